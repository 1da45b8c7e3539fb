"""Reference SQL (DuckDB dialect) for the jobs that follow a clock, stage, redeliver or move groups.

The queries use the same views as ``reference_sql`` and also ``archive_ledger`` and ``gateway_readings``.
"""

from __future__ import annotations

from tidemark.plans.reference_sql import _INSIDE, _WINDOWS, AUDIT_MESSAGES, EXPORT, LIVE, PAYMENT_JSON, SENSOR_JSON, _pairs

_JSON = PAYMENT_JSON.replace("{{", "{").replace("}}", "}")
_TABLE = "source_db || '.dbo.payments' AS table_name"
_ORDER = 'created_at, payment_id, "values"'

# Job start: earlier windows are read then, later ones at their release.
_READ_AT = "greatest(window_end + INTERVAL 5 MINUTE, TIMESTAMPTZ '2026-10-10 00:00:00+00')"
LIVE_TABLE_TO_TOPIC = (
    f"SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY window_id, {_ORDER}) - 1 AS \"offset\", window_id, read_at, "
    f"\"values\" AS value FROM (SELECT {_TABLE}, window_id, created_at, payment_id, {_READ_AT} AS read_at, {_JSON} AS \"values\" "
    f"FROM ({_pairs(EXPORT)}) WHERE inserted_at <= {_READ_AT})")

STREAM_CAPPED_CATCH_UP = f'SELECT table_name, "offset", window_id, "values" FROM ({AUDIT_MESSAGES})'

SQL_QUERY_STREAM = (
    "SELECT row_number() OVER (ORDER BY k, refunded_at, payment_id, \"values\") - 1 AS \"offset\", k AS window_id, \"values\" FROM ("
    "SELECT w.k, r.refunded_at, r.payment_id, replace(json_merge_patch('{}', json_object('payment_id', payment_id, 'source_db', source_db, "
    "'refunded_at', strftime(refunded_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), 'refund', '@REFUND@'))::VARCHAR, '\"@REFUND@\"', refund::VARCHAR) AS \"values\" "
    "FROM (SELECT payment_id, source_db, created_at AS refunded_at, -amount AS refund FROM payments WHERE is_refund) r "
    f"JOIN ({_WINDOWS.format(**LIVE)}) w ON {_INSIDE['closed'].format(t='r.refunded_at')})")

# Uncommitted archive windows with the rows that they hold now.
_ARCHIVE = (
    "l AS (SELECT DISTINCT * FROM archive_ledger), pos AS (SELECT table_name, group_name, max(last_committed) AS committed FROM l GROUP BY ALL), "
    "pend AS (SELECT l.*, pos.committed FROM l JOIN pos USING (table_name, group_name) WHERE end_offset > committed), "
    f"p AS (SELECT {_TABLE}, created_at, payment_id, {_JSON} AS \"values\" FROM payments), "
    "held AS (SELECT pend.*, p.created_at, p.payment_id, p.\"values\", count(p.payment_id) OVER w AS n, "
    f"start_offset + row_number() OVER (PARTITION BY pend.table_name, group_name, window_id ORDER BY {_ORDER}) AS \"offset\" "
    "FROM pend LEFT JOIN p ON p.table_name = pend.table_name AND created_at BETWEEN window_start AND window_end "
    "WINDOW w AS (PARTITION BY pend.table_name, group_name, window_id))")
REPLAY_WITH_MATCHING_COUNTS = (f"WITH {_ARCHIVE} SELECT table_name, group_name, window_id, \"offset\", \"values\" FROM held "
                               "WHERE n = row_count AND n > 0 AND \"offset\" > committed")
DELIVERED_RANGES = (
    f"WITH {_ARCHIVE}, o AS (SELECT table_name, group_name, unnest(range(e + 1)) AS o "
    "FROM (SELECT table_name, group_name, max(end_offset) AS e FROM l GROUP BY ALL)), "
    "sent AS (SELECT DISTINCT table_name, group_name, \"offset\" AS o FROM held WHERE n = row_count AND n > 0), "
    "s AS (SELECT o.*, o.o <= committed OR sent.o IS NOT NULL AS delivered FROM o JOIN pos USING (table_name, group_name) "
    "LEFT JOIN sent USING (table_name, group_name, o)), "
    "g AS (SELECT *, o - row_number() OVER (PARTITION BY table_name, group_name, delivered ORDER BY o) AS part FROM s) "
    "SELECT table_name, group_name, min(o) AS first_offset, max(o) AS last_offset, delivered FROM g GROUP BY table_name, group_name, delivered, part")

CHANGE_GROUP_GRID = (
    "WITH r AS (SELECT table_name, group_name, max(window_id) AS w, arg_max(window_end, window_id) AS s, arg_max(end_offset, window_id) AS e "
    f"FROM archive_ledger GROUP BY ALL), p AS (SELECT {_TABLE}, created_at, payment_id, {_JSON} AS \"values\" FROM payments), "
    "win AS (SELECT r.*, i, s + to_minutes(15 * i) AS ws FROM r, range(3000) t(i) WHERE s + to_minutes(15 * i + 20) <= TIMESTAMPTZ '2026-11-01 00:00:00+00') "
    f"SELECT table_name, group_name, e + row_number() OVER (PARTITION BY table_name, group_name ORDER BY i, {_ORDER}) AS \"offset\", w + 1 + i AS window_id, "
    "\"values\" FROM win JOIN p USING (table_name) WHERE created_at BETWEEN ws AND ws + INTERVAL 15 MINUTE")

LOST_ROW_DELIVERY = (
    "WITH l AS (SELECT DISTINCT * FROM offset_ledger), "
    f"p AS (SELECT row_number() OVER () AS id, {_TABLE}, created_at, inserted_at, payment_id, {_JSON} AS \"values\" FROM payments), "
    "lost AS (SELECT id, group_name FROM p JOIN l USING (table_name) WHERE created_at >= window_start AND "
    "(created_at < window_end OR (created_at = window_end AND group_name <> 'sampler')) GROUP BY ALL HAVING max(written_at) < any_value(inserted_at)) "
    f"SELECT table_name, group_name, row_number() OVER (PARTITION BY table_name, group_name ORDER BY {_ORDER}) - 1 AS \"offset\", payment_id, \"values\" "
    "FROM lost JOIN p USING (id)")

SENSOR_LATE_READINGS = (
    "SELECT reading_id, w.k AS window_id, device_id, read_at, arrived_at, w.we + INTERVAL 5 MINUTE AS released_at FROM gateway_readings p "
    f"JOIN ({_WINDOWS.format(**LIVE)}) w ON {_INSIDE['closed'].format(t='p.read_at')} WHERE arrived_at > w.we + INTERVAL 5 MINUTE")



def job_messages(grid: dict, table: str, time: str, keys: tuple[str, ...]) -> str:
    """Messages of one extract job: ``grid`` as in ``reference_sql``, with its start S, size L, jump J and N due windows."""
    sensors = table == "sensor_readings"
    value = SENSOR_JSON.replace("{{", "{").replace("}}", "}") if sensors else _JSON
    name = "'sensor_readings'" if sensors else "source_db || '.dbo.payments'"
    order = ", ".join(["window_id", "t", *keys, "v"])
    return (f"SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY {order}) - 1 AS \"offset\", window_id, v AS \"values\" "
            f"FROM (SELECT *, {name} AS table_name, {time} AS t, {value} AS v FROM ({_pairs(grid, table, time)}))")


QUERIES = {
    "replay_with_matching_counts": REPLAY_WITH_MATCHING_COUNTS,
    "delivered_ranges": DELIVERED_RANGES,
    "change_group_grid": CHANGE_GROUP_GRID,
    "lost_row_delivery": LOST_ROW_DELIVERY,
    "sensor_late_readings": SENSOR_LATE_READINGS,
}
