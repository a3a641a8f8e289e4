"""DuckDB SQL for the entity authorization and visibility reports."""

_AUTHORIZATION_CTE = """
    WITH judged AS (
        SELECT *, arg_min(caller, seq) FILTER (caller IS NOT NULL) OVER (PARTITION BY entity_type, entity_id) AS owner,
               coalesce(caller IN (owner, 'ops_admin'), false) AS allowed
        FROM entity_puts)"""

ENTITY_PUT_AUTHORIZATION = f"{_AUTHORIZATION_CTE} SELECT seq, entity_type, entity_id, caller, owner, allowed FROM judged"

ENTITY_VISIBILITY = f"""{_AUTHORIZATION_CTE}
    SELECT reader, entity_type, entity_id, owner, count(*) AS n_puts, max(inserted_ms) AS last_inserted_ms
    FROM judged JOIN (VALUES ('svc_etl'), ('svc_report'), ('ops_admin')) readers(reader)
      ON reader IN (owner, 'ops_admin')
    WHERE allowed GROUP BY ALL"""
