"""DuckDB SQL equivalents of the `quarantine` plans."""

from orderloom.operators.cleaning_sql import (
    KNOWN_ORDERS,
    clean_table_sql,
    is_first,
    key,
    union,
)
from orderloom.plans.corrections_sql import ORDERS_AFTER_RESEND
from orderloom.tables import CHILD_TABLES, TABLES, Table


def _join_stored_sql(table: Table) -> str:
    stored_keys_sql = f"SELECT {key(table)}, true AS is_stored FROM stored_{table.name}"
    return f"LEFT JOIN ({stored_keys_sql}) USING ({key(table)})"


LOAD_WITH_QUARANTINE = union(
    f"""SELECT '{table.name}' AS entity, row_pos,
               CASE WHEN fault IS NOT NULL THEN fault
                    WHEN NOT {is_first(table, "fault IS NOT NULL, row_pos")} THEN 'duplicate'
                    WHEN order_id NOT IN {ORDERS_AFTER_RESEND} THEN 'orphan'
                    WHEN is_stored THEN 'already_stored' ELSE 'loaded' END AS fate
        FROM {clean_table_sql("resent", table)} {_join_stored_sql(table)}"""
    for table in TABLES
)

REPLAY_PARKED_ORPHANS = union(
    f"""SELECT '{table.name}' AS entity, row_pos, order_id,
               CASE WHEN order_id NOT IN {ORDERS_AFTER_RESEND} THEN 'waiting'
                    WHEN fault IS NOT NULL OR is_stored THEN 'rejected' ELSE 'released' END AS state
        FROM (FROM {clean_table_sql("export", table)} WHERE fault IS DISTINCT FROM 'bad_number'
              QUALIFY {is_first(table)})
        {_join_stored_sql(table)}
        WHERE order_id IS NOT NULL AND order_id NOT IN {KNOWN_ORDERS}"""
    for table in CHILD_TABLES
)
