"""Import an externally trained hybrid network from its weights table and feature list."""

from dataclasses import replace

from pyspark.sql import DataFrame

from buyodds.models.neural.network import NUM_CLASSES, HYBRID, MAX_STORED_ROWS, Network
from buyodds.operators.users import Layout

_ARCHITECTURE = replace(HYBRID, scaled_inputs=False)
# Maps external batch normalisation tensor names to the internal ones.
_BATCH_NORM_NAME_MAP = {
    "bn_gamma": "norm_scale",
    "bn_beta": "norm_shift",
    "bn_mean": "norm_mean",
    "bn_var": "norm_variance",
}


def import_hybrid(
    weights_df: DataFrame, features_df: DataFrame
) -> tuple[Network, Layout]:
    """Return the network and its input layout. ``features_df`` maps each ``feature`` to its input index ``idx``.

    Raises ``ValueError`` if a tensor is missing, has the wrong shape, is not finite or does not match the features.
    """
    feature_rows = features_df.select("feature", "idx").take(MAX_STORED_ROWS)
    index_by_feature = dict(feature_rows)
    if None in index_by_feature or set(index_by_feature.values()) != set(
        range(len(feature_rows))
    ):
        raise ValueError(
            "The stored features must be distinct and numbered from 0 without gaps"
        )
    network = Network.from_table(
        weights_df.replace(_BATCH_NORM_NAME_MAP, subset="tensor_name"),
        _ARCHITECTURE,
        len(index_by_feature),
    )
    layout = Layout.of_names(sorted(index_by_feature, key=index_by_feature.get))
    input_order = [
        *range(NUM_CLASSES),
        *(NUM_CLASSES + index_by_feature[name] for name in layout.space().names),
    ]
    return (
        replace(
            network,
            weights=network.weights
            | {"dense4": network.weights["dense4"][input_order]},
        ),
        layout,
    )
