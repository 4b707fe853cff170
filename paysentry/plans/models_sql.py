"""Reference SQL (DuckDB dialect) for the model input encoding."""

from paysentry.plans.features_sql import TEST_FEATURE_TABLE_SQL, TRAIN_FEATURE_TABLE_SQL

_CATEGORIES = ["gender", "reg_country", "traffic_type", "card_type", "transaction_type"]


def _encode() -> str:
    ctes = [f"t AS (SELECT * FROM {TRAIN_FEATURE_TABLE_SQL})", f"s AS (SELECT * FROM {TEST_FEATURE_TABLE_SQL})"]
    joins, cols = [], []
    for c in _CATEGORIES:
        ctes.append(
            f"{c}_v AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS i "
            f"FROM (SELECT DISTINCT {c} AS v FROM t WHERE {c} IS NOT NULL))"
        )
        joins.append(f"LEFT JOIN {c}_v ON {c}_v.v = b.{c}")
        cols.append(f"coalesce({c}_v.i, (SELECT count(*) FROM {c}_v))::INTEGER AS {c}_idx")
    both = (
        "b AS (SELECT id_user, split, " + ", ".join(_CATEGORIES) + " FROM t UNION ALL "
        "SELECT id_user, split, " + ", ".join(_CATEGORIES) + " FROM s)"
    )
    return "WITH " + ",\n".join(ctes + [both]) + "\nSELECT b.id_user, b.split, " + ", ".join(cols) + "\nFROM b " + " ".join(joins)


ENCODE_FEATURES_SQL = _encode()
