"""Feed-forward, recurrent and hybrid networks."""
