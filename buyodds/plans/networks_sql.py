"""DuckDB reference query for the scores of ``networks.position_weighted_model``."""

from buyodds.plans.user_tables_sql import HYBRID_MODEL_INPUTS

POSITION_WEIGHTED_SCORES = f"""
SELECT usrid, 1 / (1 + exp(-(
           list_sum([j * (l1[j] + 2 * l2[j] + 3 * l3[j]) FOR j IN range(1, 41)]) / 1e7
           + list_avg([i / len(tabular) * tanh(v) FOR v, i IN tabular])
       ))) AS rst
FROM ({HYBRID_MODEL_INPUTS}) WHERE side = 'test'
"""
