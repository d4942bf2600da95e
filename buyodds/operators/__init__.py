"""DataFrame operators for events, feature tables, sampling and evaluation. Operators never mutate their input."""
