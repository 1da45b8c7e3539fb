"""Reference SQL (DuckDB dialect) stating what the fleet, sensor and progress jobs return.

Each constant is a query over views named like the tables (``payments``, ``sensor_readings``,
``offset_ledger``, ``commit_log``, ``extract_jobs``). They use range joins and global window
functions instead of this library's arithmetic, so tests can compare the two independently.
JSON payloads are built with ``json_object``; decimals and non-finite doubles are spliced in as
text to match the encoder's format exactly.
"""

from __future__ import annotations

_TS = "strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"

# JSON payload of a payments row: non-NULL columns in column order.
PAYMENT_JSON = (
    "replace(json_merge_patch('{{}}', json_object('payment_id', payment_id, 'source_db', source_db, "
    f"'created_at', {_TS.format(c='created_at')}, 'inserted_at', {_TS.format(c='inserted_at')}, "
    "'account_id', account_id, 'merchant_code', merchant_code, 'amount', '@AMOUNT@', 'fee', fee, "
    "'currency', currency, 'is_refund', is_refund, 'business_date', strftime(business_date, '%Y-%m-%d'), "
    "'memo', memo, 'card_token', to_base64(card_token)))::VARCHAR, '\"@AMOUNT@\"', amount::VARCHAR)"
)

# JSON payload of a sensor reading: NaN and infinities as strings, location nested, tags an array.
SENSOR_JSON = (
    "replace(json_merge_patch('{{}}', json_object('reading_id', reading_id, 'device_id', device_id, "
    f"'read_at', {_TS.format(c='read_at')}, "
    "'value', CASE WHEN value IS NULL THEN NULL WHEN isnan(value) THEN 'NaN' "
    "WHEN value = 'inf'::DOUBLE THEN 'Infinity' WHEN value = '-inf'::DOUBLE THEN '-Infinity' ELSE '@VALUE@' END, "
    "'unit', unit, 'status', status, 'location', location, 'tags', tags, 'firmware', firmware))::VARCHAR, "
    "'\"@VALUE@\"', coalesce(value::VARCHAR, ''))"
)

# Windows of a grid: start S, size L and jump J in seconds, N due windows.
_WINDOWS = ("SELECT range AS k, TIMESTAMPTZ '{S}' + to_seconds(range * {J}) AS ws, "
            "TIMESTAMPTZ '{S}' + to_seconds(range * {J} + {L}) AS we FROM range({N})")
_INSIDE = {"closed": "{t} >= w.ws AND {t} <= w.we", "half_open": "{t} >= w.ws AND {t} < w.we"}

EXPORT = dict(S="2026-10-01 00:00:00+00", L=3600, J=3600, N=743, bounds="closed", group="export")
AUDIT = dict(S="2026-10-08 00:00:00+00", L=7200, J=3600, N=574, bounds="closed", group="audit")
SAMPLER = dict(S="2026-10-01 00:00:00+00", L=600, J=3600, N=744, bounds="half_open", group="sampler")


def _pairs(g: dict, table: str = "payments", t: str = "created_at", extra: str = "") -> str:
    win = _WINDOWS.format(**g)
    on = _INSIDE[g["bounds"]].format(t=f"p.{t}")
    return f"SELECT p.*, w.k AS window_id, w.ws AS window_start, w.we AS window_end{extra} " \
           f"FROM {table} p JOIN ({win}) w ON {on}"


def _messages(g: dict, table: str = "payments") -> str:
    """Messages of one group over the fleet: (row, due window) pairs numbered per table."""
    return (
        "SELECT table_name, '{grp}' AS group_name, "
        "row_number() OVER (PARTITION BY table_name ORDER BY window_id, created_at, payment_id, \"values\") - 1 "
        "AS \"offset\", window_id, \"values\" FROM ("
        f"SELECT source_db || '.dbo.payments' AS table_name, window_id, created_at, payment_id, {PAYMENT_JSON} AS \"values\" "
        f"FROM ({_pairs(g, table)}))"
    ).replace("{grp}", g["group"]).replace("{{", "{").replace("}}", "}")


EXPORT_MESSAGES = _messages(EXPORT)
AUDIT_MESSAGES = _messages(AUDIT)
SAMPLER_MESSAGES = _messages(SAMPLER)
ALL_GROUP_MESSAGES = f"{EXPORT_MESSAGES} UNION ALL {AUDIT_MESSAGES} UNION ALL {SAMPLER_MESSAGES}"

_PAY_COLS = ("payment_id, source_db, created_at, inserted_at, account_id, merchant_code, amount, fee, "
             "currency, is_refund, business_date, memo, card_token")

SQL_TABLE_SCAN = "SELECT * FROM payments"
TIME_RANGE_SCAN = ("SELECT * FROM payments WHERE created_at BETWEEN TIMESTAMPTZ '2026-10-02 00:00:00+00' "
                   "AND TIMESTAMPTZ '2026-10-02 23:59:59+00'")
ROWS_TO_JSON = f"SELECT {PAYMENT_JSON.replace('{{', '{').replace('}}', '}')} AS \"values\" FROM payments"
TUMBLING_WINDOWS = f"SELECT payment_id, source_db, created_at, window_id, window_start, window_end FROM ({_pairs(EXPORT)})"
SLIDING_WINDOWS = f"SELECT payment_id, source_db, created_at, window_id, window_start, window_end FROM ({_pairs(AUDIT)})"
GAPPED_WINDOWS = f"SELECT payment_id, source_db, created_at, window_id, window_start, window_end FROM ({_pairs(SAMPLER)})"
NULL_TIMESTAMP_QUARANTINE = "SELECT * FROM payments WHERE created_at IS NULL"
DUPLICATE_SOURCE_ROWS = (f"SELECT payment_id, source_db, created_at, count(*) AS copies FROM payments "
                         f"GROUP BY ALL HAVING count(*) >= 2".replace("GROUP BY ALL", f"GROUP BY {_PAY_COLS}"))

_FLEET_TABLES = "SELECT DISTINCT source_db || '.dbo.payments' AS table_name FROM payments"


def _ledger(g: dict) -> str:
    counts = (f"SELECT source_db || '.dbo.payments' AS table_name, window_id, count(*) AS n "
              f"FROM ({_pairs(g)}) GROUP BY ALL")
    return (
        f"SELECT t.table_name, '{g['group']}' AS group_name, w.k AS window_id, w.ws AS window_start, "
        "w.we AS window_end, "
        "(-1 + coalesce(sum(coalesce(c.n, 0)) OVER (PARTITION BY t.table_name ORDER BY w.k "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS start_offset, "
        "(-1 + sum(coalesce(c.n, 0)) OVER (PARTITION BY t.table_name ORDER BY w.k))::BIGINT AS end_offset, "
        "coalesce(c.n, 0)::BIGINT AS row_count "
        f"FROM ({_FLEET_TABLES}) t CROSS JOIN ({_WINDOWS.format(**g)}) w "
        f"LEFT JOIN ({counts}) c ON c.table_name = t.table_name AND c.window_id = w.k"
    )


WINDOW_LEDGER = _ledger(EXPORT)
OFFSET_RANGE_READ = f"SELECT * FROM ({EXPORT_MESSAGES}) WHERE \"offset\" > 999 AND \"offset\" <= 1999"
CHUNK_MESSAGES = f"SELECT table_name, \"offset\", \"offset\" // 100 AS chunk_id FROM ({EXPORT_MESSAGES})"
KAFKA_SINK = f"SELECT 'payments-json' AS topic, \"values\" AS value FROM ({EXPORT_MESSAGES})"
ORDERED_DELIVERY = (f"SELECT row_number() OVER (ORDER BY table_name, \"offset\") - 1 AS position, table_name, "
                    f"\"offset\", \"values\" FROM ({EXPORT_MESSAGES})")
BACKFILL = AUDIT_MESSAGES
CONSUMER_GROUPS = ALL_GROUP_MESSAGES
STREAM_MULTI_GROUP_FANOUT = ALL_GROUP_MESSAGES
SPLIT_RUN_EQUIVALENCE = EXPORT_MESSAGES
TABLE_TO_TOPIC = (f"SELECT table_name, group_name, \"offset\", window_id, \"values\" AS value "
                  f"FROM ({EXPORT_MESSAGES})")
FILE_SINK_EXPORT = (f"SELECT table_name, CAST(TIMESTAMPTZ '2026-10-01 00:00:00+00' AT TIME ZONE 'UTC' "
                    f"+ to_seconds(window_id * 3600) AS DATE) AS day, \"offset\", window_id, \"values\" "
                    f"FROM ({EXPORT_MESSAGES})")
REPLAY_VERIFICATION = f"SELECT table_name, window_id, row_count AS messages, true AS equal FROM ({WINDOW_LEDGER})"
CAPPED_CATCH_UP = (f"SELECT table_name, window_id // 24 AS run, min(window_id) AS first_window, "
                   f"max(window_id) AS last_window, sum(row_count)::BIGINT AS messages FROM ({WINDOW_LEDGER}) GROUP BY ALL")
TOP_BUSIEST_WINDOWS = (
    "SELECT rank::INTEGER AS rank, table_name, window_id, messages FROM ("
    "SELECT row_number() OVER (ORDER BY n DESC, table_name, window_id) AS rank, table_name, window_id, "
    f"n AS messages FROM (SELECT source_db || '.dbo.payments' AS table_name, window_id, count(*) AS n "
    f"FROM ({_pairs(EXPORT)}) GROUP BY ALL)) WHERE rank <= 10")
BOUNDARY_DUPLICATE_REPORT = (
    "SELECT source_db || '.dbo.payments' AS table_name, created_at AS bound, count(*) AS rows FROM payments "
    "JOIN range(1, 743) w(k) ON created_at = TIMESTAMPTZ '2026-10-01 00:00:00+00' + to_seconds(k * 3600) GROUP BY ALL")
TIE_ORDER_CHECK = (
    "SELECT table_name, window_id, count(*) AS tied_groups FROM ("
    "SELECT table_name, window_id, created_at, payment_id FROM ("
    f"SELECT DISTINCT source_db || '.dbo.payments' AS table_name, window_id, {_PAY_COLS} FROM ({_pairs(EXPORT)})) "
    "GROUP BY ALL HAVING count(*) >= 2) GROUP BY ALL")
TOP_ACCOUNTS_PER_WINDOW = (
    "SELECT window_id, rank::INTEGER AS rank, account_id, messages, messages / total AS share FROM ("
    "SELECT window_id, account_id, messages, sum(messages) OVER (PARTITION BY window_id) AS total, "
    "row_number() OVER (PARTITION BY window_id ORDER BY (account_id IS NULL), messages DESC, account_id) AS rank "
    f"FROM (SELECT window_id, account_id, count(*) AS messages FROM ({_pairs(EXPORT)}) GROUP BY ALL)) "
    "WHERE rank <= 3 AND account_id IS NOT NULL")
MESSAGE_DECODE = (
    f"SELECT table_name, \"offset\", {_PAY_COLS} FROM ("
    "SELECT source_db || '.dbo.payments' AS table_name, row_number() OVER (PARTITION BY source_db "
    f"ORDER BY window_id, created_at, payment_id, {PAYMENT_JSON.replace('{{', '{').replace('}}', '}')}) - 1 AS \"offset\", "
    f"* FROM ({_pairs(EXPORT)}))")

# ---- progress over the stored ledger and commit log -------------------------------------------
_LEDGER = "(SELECT DISTINCT * FROM offset_ledger)"
_COMMITS = "(SELECT DISTINCT * FROM commit_log)"
_POS = f"(SELECT table_name, group_name, max(committed_offset) AS committed FROM commit_log GROUP BY ALL)"

CONSUMER_LAG = (
    "SELECT l.table_name, l.group_name, max(end_offset) AS end_offset, coalesce(any_value(c.committed), -1) AS committed, "
    "greatest(max(end_offset) - coalesce(any_value(c.committed), -1), 0) AS lag_messages, "
    "count(*) FILTER (WHERE end_offset > coalesce(c.committed, -1) AND row_count > 0) AS pending_windows, "
    "min(window_start) FILTER (WHERE end_offset > coalesce(c.committed, -1) AND row_count > 0) AS oldest_pending_start "
    f"FROM {_LEDGER} l LEFT JOIN {_POS} c USING (table_name, group_name) GROUP BY ALL")
LATEST_PROGRESS = (
    "SELECT g.table_name, g.group_name, r.window_id, r.window_end, coalesce(r.end_offset, -1) AS end_offset, "
    "coalesce(c.committed, -1) AS committed_offset, coalesce(r.window_id + 1, 0) AS next_window_id FROM "
    "(SELECT table_name, group_name FROM offset_ledger UNION SELECT table_name, group_name FROM commit_log) g "
    f"LEFT JOIN (SELECT table_name, group_name, arg_max(window_id, window_id) AS window_id, "
    f"arg_max(window_end, window_id) AS window_end, arg_max(end_offset, window_id) AS end_offset FROM {_LEDGER} GROUP BY ALL) r "
    f"USING (table_name, group_name) LEFT JOIN {_POS} c USING (table_name, group_name)")
COMMIT_PROGRESS = (
    "SELECT table_name, group_name, max(committed_offset) AS committed_offset, count(DISTINCT commit_seq) AS commits, "
    "count(*) FILTER (WHERE committed_offset < prev) AS regressions, "
    "CASE WHEN count(*) FILTER (WHERE committed_offset < prev) > 0 THEN 'error' ELSE 'ok' END AS status FROM ("
    "SELECT *, max(committed_offset) OVER (PARTITION BY table_name, group_name ORDER BY commit_seq "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM {_COMMITS}) GROUP BY ALL")
COMMIT_REGRESSION_CHECK = (
    "WITH c AS (SELECT *, coalesce(max(committed_offset) OVER (PARTITION BY table_name, group_name ORDER BY commit_seq "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS previous_max FROM {_COMMITS}), "
    "t AS (SELECT table_name, group_name, max(end_offset) AS top FROM offset_ledger GROUP BY ALL) "
    "SELECT table_name, group_name, commit_seq, committed_offset, previous_max, 'regression' AS issue FROM c "
    "WHERE committed_offset < previous_max UNION ALL "
    "SELECT c.table_name, c.group_name, commit_seq, committed_offset, previous_max, 'beyond_ledger' FROM c "
    "LEFT JOIN t USING (table_name, group_name) WHERE (t.top IS NULL AND committed_offset >= 0) OR committed_offset > t.top")
LEDGER_COMPACTION = f"SELECT * FROM {_LEDGER}"
LEDGER_INTEGRITY_CHECK = (
    "WITH l AS " + _LEDGER + ", ids AS (SELECT DISTINCT table_name, group_name, window_id FROM l), "
    "top AS (SELECT table_name, group_name, max(window_id) AS m FROM ids GROUP BY ALL) "
    "SELECT table_name, group_name, window_id, 'duplicate' AS issue FROM offset_ledger GROUP BY ALL HAVING count(*) > 1 "
    "UNION SELECT t.table_name, t.group_name, r.range, 'gap' FROM top t, range(0, t.m) r "
    "WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.table_name = t.table_name AND i.group_name = t.group_name "
    "AND i.window_id = r.range) "
    "UNION SELECT a.table_name, a.group_name, a.window_id, 'offset_break' FROM l a LEFT JOIN l b "
    "ON a.table_name = b.table_name AND a.group_name = b.group_name AND b.window_id = a.window_id - 1 "
    "WHERE (a.window_id = 0 AND a.start_offset <> -1) OR (a.window_id > 0 AND b.window_id IS NOT NULL "
    "AND a.start_offset <> b.end_offset) "
    "UNION SELECT table_name, group_name, window_id, 'count_mismatch' FROM l WHERE row_count <> end_offset - start_offset")
OFFSET_TO_WINDOW = (
    "SELECT c.table_name, c.group_name, c.o AS \"offset\", l.window_id, l.window_start, l.window_end FROM "
    "(SELECT DISTINCT table_name, group_name, committed_offset AS o FROM commit_log WHERE committed_offset >= 0) c "
    f"LEFT JOIN {_LEDGER} l ON l.table_name = c.table_name AND l.group_name = c.group_name "
    "AND c.o > l.start_offset AND c.o <= l.end_offset")
PENDING_MESSAGES = (
    "WITH l AS " + _LEDGER + ", b AS (SELECT l.table_name, l.group_name, coalesce(any_value(p.committed), -1) AS lo, "
    f"max(end_offset) AS hi FROM l LEFT JOIN {_POS} p USING (table_name, group_name) GROUP BY ALL), "
    "o AS (SELECT table_name, group_name, r.range AS o FROM b, range(b.lo + 1, b.hi + 1) r) "
    "SELECT o.table_name, o.group_name, o.o AS \"offset\", min(l.window_id) AS window_id FROM o LEFT JOIN l "
    "ON l.table_name = o.table_name AND l.group_name = o.group_name AND o.o > l.start_offset AND o.o <= l.end_offset "
    "GROUP BY ALL")
FLEET_PROGRESS_SUMMARY = (
    "WITH d AS (SELECT * FROM (VALUES ('export', 742), ('audit', 573), ('sampler', 743)) v(group_name, last_window)), "
    "t AS (SELECT table_name, group_name, max(window_id) AS w, max(end_offset) AS e FROM offset_ledger GROUP BY ALL) "
    "SELECT group_name, count(DISTINCT table_name) AS tables, count(*) FILTER (WHERE w = last_window) AS caught_up, "
    "count(*) FILTER (WHERE w <> last_window OR last_window IS NULL) AS stalled, "
    "sum(greatest(e - coalesce(committed, -1), 0))::BIGINT AS pending_messages "
    f"FROM t LEFT JOIN {_POS} USING (table_name, group_name) LEFT JOIN d USING (group_name) GROUP BY ALL")

# Rows of each group's grid joined to the stored record of their window.
_ROW_RECORDS = " UNION ALL ".join(
    f"SELECT '{g['group']}' AS group_name, p.* FROM ({_pairs(g)}) p" for g in (EXPORT, AUDIT, SAMPLER))
_IN_RECORD = (f"SELECT r.table_name, r.group_name, r.window_id, p.payment_id, p.created_at, p.inserted_at, "
              f"r.written_at FROM ({_ROW_RECORDS}) p JOIN {_LEDGER} r "
              "ON r.table_name = p.source_db || '.dbo.payments' AND r.group_name = p.group_name "
              "AND r.window_id = p.window_id")
LATE_ROW_REPORT = f"SELECT * FROM ({_IN_RECORD}) WHERE inserted_at > written_at"
MISSED_ROWS_SUMMARY = (
    "WITH m AS (SELECT table_name, group_name, window_id, count(*) AS n FROM (" + LATE_ROW_REPORT + ") GROUP BY ALL) "
    "SELECT l.table_name, l.group_name, coalesce(sum(m.n), 0)::BIGINT AS missed, count(m.n) AS windows_hit, "
    "CASE WHEN sum(l.row_count) + coalesce(sum(m.n), 0) > 0 THEN coalesce(sum(m.n), 0) / "
    "(sum(l.row_count) + coalesce(sum(m.n), 0)) ELSE 0.0 END AS share "
    f"FROM {_LEDGER} l LEFT JOIN m USING (table_name, group_name, window_id) GROUP BY ALL")
REPLAY_COUNT_CHECK = (
    "SELECT l.table_name, l.group_name, l.window_id, l.row_count, coalesce(c.n, 0) AS current_count "
    f"FROM {_LEDGER} l LEFT JOIN (SELECT source_db || '.dbo.payments' AS table_name, group_name, window_id, "
    f"count(*) AS n FROM ({_ROW_RECORDS}) GROUP BY ALL) c USING (table_name, group_name, window_id) "
    "WHERE coalesce(c.n, 0) <> l.row_count")

# ---- sensors -----------------------------------------------------------------------------------
LIVE = dict(S="2026-10-01 00:00:00+00", L=60, J=60, N=44635, bounds="closed", group="live")
HOURLY = dict(S="2026-10-01 00:00:00+00", L=3600, J=3600, N=743, bounds="closed", group="hourly")
SENSOR_HOURLY = dict(S="2026-10-01 00:00:01+00", L=3600, J=3600, N=743, bounds="half_open", group="hourly")
_GATE = dict(LIVE, N=20875)

DELAY_GATE = (
    "SELECT w.k AS window_id, w.ws AS window_start, w.we AS window_end, count(p.reading_id) AS messages "
    f"FROM ({_WINDOWS.format(**_GATE)}) w LEFT JOIN sensor_readings p ON {_INSIDE['closed'].format(t='p.read_at')} "
    "GROUP BY ALL")
DENSE_OFFSETS = (
    "SELECT row_number() OVER (ORDER BY window_id, read_at, reading_id) - 1 AS \"offset\", window_id, reading_id "
    f"FROM ({_pairs(HOURLY, 'sensor_readings', 'read_at')})")
_SENSOR_JSON = SENSOR_JSON.replace("{{", "{").replace("}}", "}")
SENSOR_BACKFILL_EXPORT = (
    "SELECT row_number() OVER (ORDER BY window_id, read_at, reading_id, \"values\") - 1 AS \"offset\", window_id, \"values\" "
    f"FROM (SELECT window_id, read_at, reading_id, {_SENSOR_JSON} AS \"values\" "
    f"FROM ({_pairs(SENSOR_HOURLY, 'sensor_readings', 'read_at')}))")
SQL_TABLE_STREAM = (f"SELECT window_id, {_SENSOR_JSON} AS \"values\" "
                    f"FROM ({_pairs(LIVE, 'sensor_readings', 'read_at')})")
STREAM_RESTART_FROM_CHECKPOINT = (
    "SELECT row_number() OVER (ORDER BY window_id, read_at, reading_id, \"values\") - 1 AS \"offset\", window_id, \"values\" "
    f"FROM (SELECT window_id, read_at, reading_id, {_SENSOR_JSON} AS \"values\" "
    f"FROM ({_pairs(LIVE, 'sensor_readings', 'read_at')}))")
STREAM_WINDOW_COUNTS = (
    "SELECT w.k AS window_id, w.ws AS window_start, count(p.reading_id) AS messages "
    f"FROM ({_WINDOWS.format(**LIVE)}) w LEFT JOIN sensor_readings p ON {_INSIDE['closed'].format(t='p.read_at')} "
    "GROUP BY ALL")
STREAM_LATE_ROW_SIDE_OUTPUT = (
    "SELECT source_db || '.dbo.payments' AS table_name, window_id, payment_id, created_at, inserted_at "
    f"FROM ({_pairs(EXPORT)}) WHERE inserted_at > window_end + INTERVAL 5 MINUTE")

# ---- stored progress continued: replay of uncommitted windows and new windows -----------------
_AT_06 = {"export": dict(EXPORT, N=749), "audit": dict(AUDIT, N=580), "sampler": dict(SAMPLER, N=750)}


def _current(groups: list[str]) -> str:
    """Current messages of the groups' windows (at the later clock), unnumbered."""
    parts = []
    for g in groups:
        grid = _AT_06[g]
        parts.append(f"SELECT source_db || '.dbo.payments' AS table_name, '{g}' AS group_name, window_id, "
                     f"created_at, payment_id, {PAYMENT_JSON.replace('{{', '{').replace('}}', '}')} AS \"values\" "
                     f"FROM ({_pairs(grid)})")
    return " UNION ALL ".join(parts)


def _replayed(groups: list[str]) -> str:
    names = ", ".join(f"'{g}'" for g in groups)
    return (
        f"WITH l AS (SELECT DISTINCT * FROM offset_ledger WHERE group_name IN ({names})), "
        f"c AS ({_current(groups)}), "
        "pos AS (SELECT table_name, group_name, max(committed_offset) AS committed FROM commit_log GROUP BY ALL), "
        "pend AS (SELECT l.*, coalesce(pos.committed, -1) AS committed FROM l LEFT JOIN pos USING (table_name, group_name) "
        "WHERE l.end_offset > coalesce(pos.committed, -1)), "
        "cnt AS (SELECT table_name, group_name, window_id, count(*) AS n FROM c GROUP BY ALL), "
        "ok AS (SELECT pend.* FROM pend LEFT JOIN cnt USING (table_name, group_name, window_id) "
        "WHERE coalesce(cnt.n, 0) = pend.row_count) "
        "SELECT table_name, group_name, \"offset\", window_id, \"values\" FROM ("
        "SELECT c.table_name, c.group_name, ok.start_offset + row_number() OVER (PARTITION BY c.table_name, "
        "c.group_name, c.window_id ORDER BY c.created_at, c.payment_id, c.\"values\") AS \"offset\", c.window_id, "
        "c.\"values\", ok.committed FROM c JOIN ok USING (table_name, group_name, window_id)) WHERE \"offset\" > committed")


def _new_windows(groups: list[str]) -> str:
    return (
        f"WITH c AS ({_current(groups)}), "
        "r AS (SELECT table_name, group_name, max(window_id) AS w, arg_max(end_offset, window_id) AS e "
        "FROM offset_ledger GROUP BY ALL) "
        "SELECT c.table_name, c.group_name, r.e + row_number() OVER (PARTITION BY c.table_name, c.group_name "
        "ORDER BY c.window_id, c.created_at, c.payment_id, c.\"values\") AS \"offset\", c.window_id, c.\"values\" "
        "FROM c JOIN r USING (table_name, group_name) WHERE c.window_id > r.w")


_GROUPS = ["export", "audit", "sampler"]
REPLAY_OFFSETS = _replayed(["export"])
CRASH_RECOVERY = _replayed(_GROUPS)
RESUME_EXTRACT = _new_windows(_GROUPS)
INCREMENTAL_EXTRACT = f"{CRASH_RECOVERY} UNION ALL {RESUME_EXTRACT}".replace(
    f"{CRASH_RECOVERY} UNION ALL", f"SELECT * FROM ({CRASH_RECOVERY}) UNION ALL SELECT * FROM (", 1) + ")"
LEDGER_UPSERT = (
    "WITH s AS (SELECT DISTINCT table_name, group_name, window_id, window_start, window_end, start_offset, "
    f"end_offset, row_count FROM offset_ledger), n AS ({WINDOW_LEDGER}) "
    "SELECT * FROM s UNION ALL SELECT n.* FROM n WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.table_name = n.table_name "
    "AND s.group_name = n.group_name AND s.window_id = n.window_id)")
_HELD = _messages(EXPORT, "(SELECT * FROM payments WHERE inserted_at <= TIMESTAMPTZ '2026-10-10 00:00:00+00')")
MERGE_FIRST_WINS = (
    f"WITH h AS ({_HELD}), r AS (SELECT * FROM ({EXPORT_MESSAGES}) WHERE window_id <= 300) "
    "SELECT * FROM h UNION ALL SELECT r.* FROM r WHERE NOT EXISTS "
    "(SELECT 1 FROM h WHERE h.table_name = r.table_name AND h.\"offset\" = r.\"offset\")")
ARRIVAL_LAG_PROFILE = (
    "WITH x AS (SELECT source_db, (epoch_us(inserted_at) - epoch_us(created_at)) / 1e6 AS lag FROM payments "
    "WHERE created_at IS NOT NULL), r AS (SELECT source_db, lag, row_number() OVER (PARTITION BY source_db ORDER BY lag) AS rn, "
    "count(*) OVER (PARTITION BY source_db) AS n FROM x) "
    "SELECT source_db, any_value(n) AS rows, min(lag) FILTER (WHERE rn * 2 >= n) AS p50_lag_s, "
    "min(lag) FILTER (WHERE rn * 100 >= 99 * n) AS p99_lag_s, max(lag) AS max_lag_s, "
    "avg(CASE WHEN lag > 300 THEN 1.0 ELSE 0.0 END) AS late_share FROM r GROUP BY ALL")
GRID_CONSISTENCY_CHECK = (
    "WITH l AS (SELECT DISTINCT table_name, group_name, window_id, window_start, window_end FROM offset_ledger), "
    "s AS (SELECT *, (epoch_us(window_end) - epoch_us(window_start)) / 1e6 AS sz, "
    "(epoch_us(window_start) - lag(epoch_us(window_start)) OVER w) / 1e6 / (window_id - lag(window_id) OVER w) AS jp "
    "FROM l WINDOW w AS (PARTITION BY table_name, group_name ORDER BY window_id)), "
    "g AS (SELECT table_name, group_name, count(DISTINCT sz) AS ns, min(sz) AS sz, count(DISTINCT jp) AS nj, "
    "min(jp) AS jp FROM s GROUP BY ALL), "
    "st AS (SELECT s.table_name, s.group_name, count(DISTINCT epoch_us(s.window_start) - s.window_id * CAST(g.jp * 1e6 AS BIGINT)) AS nst, "
    "min(epoch_us(s.window_start) - s.window_id * CAST(g.jp * 1e6 AS BIGINT)) AS st FROM s JOIN g USING (table_name, group_name) "
    "WHERE g.nj = 1 GROUP BY ALL) "
    "SELECT table_name, group_name, CASE WHEN ns = 1 AND sz = floor(sz) THEN sz::BIGINT END AS size_s, "
    "CASE WHEN nj = 1 AND jp = floor(jp) THEN jp::BIGINT END AS jump_s, "
    "CASE WHEN nj = 1 AND jp = floor(jp) AND nst = 1 THEN make_timestamptz(st) END AS start, "
    "(ns = 1 AND sz = floor(sz) AND (nj = 0 OR (nj = 1 AND jp = floor(jp) AND nst = 1))) AS consistent "
    "FROM g LEFT JOIN st USING (table_name, group_name)")

def _seconds(col: str) -> str:
    """Seconds of a '<integer> <unit>' option, NULL when it does not parse."""
    t = f"lower(trim({col}))"
    unit = f"regexp_extract({t}, '^(-?[0-9]+)\\s+([a-z]+)$', 2)"
    factor = (f"CASE {unit} WHEN 'second' THEN 1 WHEN 'seconds' THEN 1 WHEN 'minute' THEN 60 "
              f"WHEN 'minutes' THEN 60 WHEN 'hour' THEN 3600 WHEN 'hours' THEN 3600 END")
    amount = f"TRY_CAST(regexp_extract({t}, '^(-?[0-9]+)\\s+([a-z]+)$', 1) AS BIGINT)"
    return f"CASE WHEN regexp_matches({t}, '^(-?[0-9]+)\\s+([a-z]+)$') THEN {amount} * {factor} END"


VALIDATE_EXTRACT_OPTIONS = (
    "WITH p AS (SELECT job_name, "
    "CASE WHEN group_name IS NULL OR trim(group_name) = '' THEN 'default' ELSE trim(group_name) END AS g, "
    f"CASE WHEN window_size IS NULL THEN 60 ELSE {_seconds('window_size')} END AS sz, "
    "window_jump IS NULL AS jump_missing, "
    f"{_seconds('window_jump')} AS jp_parsed, "
    f"CASE WHEN delay IS NULL THEN 300 ELSE {_seconds('delay')} END AS dl, "
    "start_time IS NULL AS no_start, "
    "CASE WHEN regexp_matches(trim(start_time), '^[0-9]+$') THEN TRY_CAST(trim(start_time) AS BIGINT) END AS st, "
    "lower(trim(coalesce(bounds, 'closed'))) AS b, "
    "CASE WHEN regexp_matches(trim(coalesce(chunk_rows, '100')), '^[0-9]+$') "
    "THEN TRY_CAST(trim(coalesce(chunk_rows, '100')) AS INTEGER) END AS ch FROM extract_jobs), "
    "q AS (SELECT *, coalesce(sz > 0, false) AS sz_ok, "
    "CASE WHEN jump_missing THEN CASE WHEN coalesce(sz > 0, false) THEN sz END ELSE jp_parsed END AS jp FROM p), "
    "r AS (SELECT *, coalesce(jp > 0, false) AS jp_ok, coalesce(dl >= 0, false) AS dl_ok, "
    "(no_start OR st IS NOT NULL) AS st_ok, b IN ('closed', 'half_open') AS b_ok, coalesce(ch > 0, false) AS ch_ok FROM q) "
    "SELECT job_name, g AS group_name, (sz_ok AND jp_ok AND dl_ok AND st_ok AND b_ok AND ch_ok) AS valid, "
    "CASE WHEN sz_ok THEN sz END AS window_size_s, CASE WHEN jp_ok THEN jp END AS window_jump_s, "
    "CASE WHEN dl_ok THEN dl END AS delay_s, "
    "CASE WHEN st IS NOT NULL THEN to_timestamp(0) + to_microseconds(st * 1000) END AS start_time, "
    "CASE WHEN b_ok THEN b END AS bounds, CASE WHEN ch_ok THEN ch END AS chunk_rows, "
    "CASE WHEN NOT sz_ok THEN 'invalid window_size' WHEN NOT jp_ok THEN 'invalid window_jump' "
    "WHEN NOT dl_ok THEN 'invalid delay' WHEN NOT st_ok THEN 'invalid start_time' "
    "WHEN NOT b_ok THEN 'invalid bounds' WHEN NOT ch_ok THEN 'invalid chunk_rows' END AS error FROM r")

QUERIES = {
    "replay_offsets": REPLAY_OFFSETS,
    "crash_recovery": CRASH_RECOVERY,
    "resume_extract": RESUME_EXTRACT,
    "incremental_extract": INCREMENTAL_EXTRACT,
    "ledger_upsert": LEDGER_UPSERT,
    "merge_first_wins": MERGE_FIRST_WINS,
    "arrival_lag_profile": ARRIVAL_LAG_PROFILE,
    "grid_consistency_check": GRID_CONSISTENCY_CHECK,
    "sql_table_scan": SQL_TABLE_SCAN,
    "time_range_scan": TIME_RANGE_SCAN,
    "rows_to_json": ROWS_TO_JSON,
    "tumbling_windows": TUMBLING_WINDOWS,
    "sliding_windows": SLIDING_WINDOWS,
    "gapped_windows": GAPPED_WINDOWS,
    "null_timestamp_quarantine": NULL_TIMESTAMP_QUARANTINE,
    "duplicate_source_rows": DUPLICATE_SOURCE_ROWS,
    "window_ledger": WINDOW_LEDGER,
    "offset_range_read": OFFSET_RANGE_READ,
    "chunk_messages": CHUNK_MESSAGES,
    "kafka_sink": KAFKA_SINK,
    "ordered_delivery": ORDERED_DELIVERY,
    "message_decode": MESSAGE_DECODE,
    "backfill": BACKFILL,
    "consumer_groups": CONSUMER_GROUPS,
    "split_run_equivalence": SPLIT_RUN_EQUIVALENCE,
    "file_sink_export": FILE_SINK_EXPORT,
    "replay_verification": REPLAY_VERIFICATION,
    "capped_catch_up": CAPPED_CATCH_UP,
    "top_busiest_windows": TOP_BUSIEST_WINDOWS,
    "boundary_duplicate_report": BOUNDARY_DUPLICATE_REPORT,
    "tie_order_check": TIE_ORDER_CHECK,
    "top_accounts_per_window": TOP_ACCOUNTS_PER_WINDOW,
    "consumer_lag": CONSUMER_LAG,
    "fleet_progress_summary": FLEET_PROGRESS_SUMMARY,
    "latest_progress": LATEST_PROGRESS,
    "commit_progress": COMMIT_PROGRESS,
    "commit_regression_check": COMMIT_REGRESSION_CHECK,
    "ledger_compaction": LEDGER_COMPACTION,
    "ledger_integrity_check": LEDGER_INTEGRITY_CHECK,
    "offset_to_window": OFFSET_TO_WINDOW,
    "pending_messages": PENDING_MESSAGES,
    "late_row_report": LATE_ROW_REPORT,
    "missed_rows_summary": MISSED_ROWS_SUMMARY,
    "replay_count_check": REPLAY_COUNT_CHECK,
    "delay_gate": DELAY_GATE,
    "dense_offsets": DENSE_OFFSETS,
    "sensor_backfill_export": SENSOR_BACKFILL_EXPORT,
}
