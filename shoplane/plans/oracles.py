"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the shop's tables as views named after them and is used
to check the Spark job of the same name.  The statements restate the rules in
plain SQL: JSON fields are read with DuckDB's JSON functions, guarded so that
a value that is not a JSON object gives nulls, and ids are validated with the
same digit pattern as the jobs.
"""

# A JSON value counts only when it is a valid JSON object.
_IS_OBJECT = "CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END"


def _text(path: str) -> str:
    return f"CASE WHEN is_obj THEN json_extract_string(v, '{path}') END"


def _double(path: str) -> str:
    return (f"CASE WHEN is_obj AND json_type(v, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN json_extract(v, '{path}')::DOUBLE END")


def _int(path: str) -> str:
    return (f"CASE WHEN is_obj AND json_type(v, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(v, '{path}') AS INTEGER) END")


def _time(path: str) -> str:
    s = _text(path)
    return (f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
            f"THEN TRY_CAST(CASE WHEN regexp_matches({s}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {s} ELSE {s} || 'Z' END "
            f"AS TIMESTAMPTZ) END")


def _valid_id(expr: str) -> str:
    digits = f"regexp_extract({expr}, '^\\s*0*([0-9]+)\\s*$', 1)"
    return (f"CASE WHEN regexp_full_match({expr}, '\\s*0*([0-9]+)\\s*') AND length({digits}) <= 10 "
            f"AND TRY_CAST({digits} AS BIGINT) <= 2147483647 THEN TRY_CAST({digits} AS INTEGER) END")


def _records(table: str, prefix: str = "") -> str:
    return (f"{prefix}raw AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", decode(value) AS v "
            f"FROM {table}), {prefix}rec AS (SELECT *, {_IS_OBJECT} AS is_obj FROM {prefix}raw)")


# Decoded product feed records (id, name, price, stock, times) with record position.
PRODUCT_RECORDS_DECODED = (
    f"{_records('product_records')}, "
    f"products AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    f"{_text('$.product_id')} AS product_id, {_text('$.name')} AS name, "
    f"{_text('$.description')} AS description, {_text('$.category')} AS category, "
    f"{_text('$.brand')} AS brand, {_double('$.price.amount')} AS amount, "
    f"{_text('$.price.currency')} AS currency, {_int('$.stock.available')} AS available, "
    f"{_int('$.stock.reserved')} AS reserved, {_time('$.updated_at')} AS updated_at, "
    f"is_obj AND json_type(v, '$.price') = 'OBJECT' AS price_obj, "
    f"is_obj AND json_type(v, '$.stock') = 'OBJECT' AS stock_obj FROM rec)"
)

# Decoded client requests with record position and arrival.
REQUESTS_DECODED = (
    f"{_records('request_records', 'q')}, "
    f"requests AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    f"{_text('$.type')} AS type, {_text('$.query')} AS query, {_text('$.user_id')} AS user_id, "
    f"{_text('$.product_id')} AS product_id, {_time('$.timestamp')} AS event_time, "
    f"{_int('$.results_count')} AS results_count FROM qrec)"
)

# Valid view interactions with event time.
INTERACTIONS = (
    f"{REQUESTS_DECODED}, "
    f"inter AS (SELECT {_valid_id('user_id')} AS user_id, {_valid_id('product_id')} AS product_id, "
    f"1.0::DOUBLE AS rating, event_time, \"timestamp\" FROM requests WHERE type = 'view'), "
    f"interactions AS (SELECT * FROM inter WHERE user_id IS NOT NULL AND product_id IS NOT NULL)"
)

DENYLIST = "deny AS (SELECT DISTINCT product_id FROM banned_products WHERE product_id IS NOT NULL)"

NEWEST_ADJUSTMENT = (
    "newest AS (SELECT product_id, arg_max_null(price_factor, (drawn_at, adjustment_id)) AS price_factor, "
    "arg_max_null(available, (drawn_at, adjustment_id)) AS new_available FROM price_adjustments GROUP BY product_id)"
)

REPRICED_AMOUNT = (
    "CASE WHEN n.price_factor IS NULL THEN c.price.amount "
    "ELSE round(c.price.amount::DECIMAL(22,8) * n.price_factor::DECIMAL(10,6), 2)::DOUBLE END"
)

CATALOG_SCAN_SQL = "SELECT * FROM catalog"

DENYLIST_SCAN_SQL = f"WITH {DENYLIST} SELECT product_id FROM deny"

DENYLIST_BAN_SQL = (
    f"WITH {DENYLIST} SELECT product_id FROM deny UNION "
    "SELECT product_id FROM ban_commands WHERE command = 'ban' AND product_id IS NOT NULL"
)

DENYLIST_UNBAN_SQL = (
    f"WITH {DENYLIST} SELECT c.command_id, c.product_id, "
    "CASE WHEN EXISTS (SELECT 1 FROM deny d WHERE d.product_id = c.product_id) THEN 'removed' "
    "ELSE 'not_found' END AS status FROM ban_commands c WHERE c.command = 'unban'"
)

DENYLIST_SAVE_SQL = (
    f"WITH {DENYLIST} SELECT list_sort(list(product_id)) AS banned_ids FROM deny"
)

DENYLIST_REPLAY_SQL = (
    f"WITH {DENYLIST}, eff AS (SELECT product_id, arg_max_null(command, (issued_at, command_id)) AS last "
    "FROM ban_commands WHERE command IN ('ban', 'unban') AND product_id IS NOT NULL GROUP BY product_id) "
    "SELECT product_id FROM deny WHERE NOT EXISTS (SELECT 1 FROM eff WHERE eff.product_id = deny.product_id) "
    "UNION SELECT product_id FROM eff WHERE last = 'ban'"
)

DENYLIST_STATUS_SQL = (
    f"WITH {DENYLIST}, eff AS (SELECT command_id, command, product_id, issued_at, "
    "lag(command) OVER (PARTITION BY product_id ORDER BY issued_at, command_id) AS prev "
    "FROM ban_commands WHERE command IN ('ban', 'unban') AND product_id IS NOT NULL), "
    "st AS (SELECT command_id, CASE WHEN prev IS NULL THEN EXISTS (SELECT 1 FROM deny d "
    "WHERE d.product_id = eff.product_id) ELSE prev = 'ban' END AS was, command FROM eff), "
    "stat AS (SELECT command_id, CASE WHEN command = 'ban' THEN CASE WHEN was THEN 'already_banned' "
    "ELSE 'added' END ELSE CASE WHEN was THEN 'removed' ELSE 'not_found' END END AS status FROM st), "
    "allc AS (SELECT c.*, CASE WHEN c.command = 'list_banned' THEN 'listed' "
    "ELSE coalesce(s.status, 'ignored') END AS status FROM ban_commands c LEFT JOIN stat s USING (command_id)), "
    "run AS (SELECT *, sum(CASE status WHEN 'added' THEN 1 WHEN 'removed' THEN -1 ELSE 0 END) "
    "OVER (ORDER BY issued_at, command_id ROWS UNBOUNDED PRECEDING) AS delta FROM allc) "
    "SELECT command_id, command, product_id, status, "
    "CASE WHEN status = 'listed' THEN delta + (SELECT count(*) FROM deny) END::BIGINT AS size FROM run"
)

REPRICE_SQL = (
    f"WITH {NEWEST_ADJUSTMENT} SELECT c.product_id, c.store_id, c.price.amount AS old_amount, "
    f"{REPRICED_AMOUNT} AS amount, c.price.currency AS currency "
    "FROM catalog c LEFT JOIN newest n ON n.product_id = c.product_id"
)

RESTOCK_SQL = (
    f"WITH {NEWEST_ADJUSTMENT} SELECT c.product_id, c.store_id, "
    "coalesce(n.new_available, c.stock.available) AS available, c.stock.reserved AS reserved "
    "FROM catalog c LEFT JOIN newest n ON n.product_id = c.product_id"
)

SELLABLE_CATALOG_SQL = (
    f"WITH {DENYLIST}, {NEWEST_ADJUSTMENT} SELECT c.product_id, c.store_id, c.name, "
    f"{REPRICED_AMOUNT} AS amount, c.price.currency AS currency "
    "FROM catalog c LEFT JOIN newest n ON n.product_id = c.product_id "
    "WHERE NOT EXISTS (SELECT 1 FROM deny d WHERE d.product_id = c.product_id)"
)

PRODUCT_DISPLAY_SQL = (
    "SELECT product_id, name || ' - ' || round(price.amount::DECIMAL(38,8), 2)::VARCHAR || ' ' "
    "|| price.currency AS line FROM catalog"
)

CATALOG_LATEST_SQL = (
    f"WITH {PRODUCT_RECORDS_DECODED} SELECT product_id, "
    "arg_max_null(name, (\"timestamp\", \"partition\", \"offset\")) AS name, "
    "arg_max_null(description, (\"timestamp\", \"partition\", \"offset\")) AS description, "
    "arg_max_null(CASE WHEN price_obj THEN {'amount': amount, 'currency': currency} END, "
    "(\"timestamp\", \"partition\", \"offset\")) AS price, "
    "arg_max_null(category, (\"timestamp\", \"partition\", \"offset\")) AS category, "
    "arg_max_null(brand, (\"timestamp\", \"partition\", \"offset\")) AS brand, "
    "arg_max_null(CASE WHEN stock_obj THEN {'available': available, 'reserved': reserved} END, "
    "(\"timestamp\", \"partition\", \"offset\")) AS stock, "
    "arg_max_null(updated_at, (\"timestamp\", \"partition\", \"offset\")) AS updated_at, "
    "max(\"timestamp\") AS arrived_at FROM products WHERE product_id IS NOT NULL GROUP BY product_id"
)

MODERATE_PRODUCTS_SQL = (
    f"WITH {PRODUCT_RECORDS_DECODED}, {DENYLIST} SELECT \"partition\", \"offset\", product_id, name "
    "FROM products p WHERE NOT EXISTS (SELECT 1 FROM deny d WHERE d.product_id = p.product_id)"
)

REJECTED_PRODUCTS_SQL = (
    f"WITH {PRODUCT_RECORDS_DECODED}, {DENYLIST} SELECT \"partition\", \"offset\", product_id, name "
    "FROM products p WHERE EXISTS (SELECT 1 FROM deny d WHERE d.product_id = p.product_id)"
)

DELIVERY_SUMMARY_SQL = (
    "SELECT topic, \"partition\", count(DISTINCT \"offset\") AS records, min(\"offset\") AS first_offset, "
    "max(\"offset\") AS last_offset FROM product_records GROUP BY topic, \"partition\""
)

PRICE_HISTORY_SQL = (
    f"WITH {PRODUCT_RECORDS_DECODED}, d AS (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * "
    "FROM products WHERE product_id IS NOT NULL AND amount IS NOT NULL), "
    "o AS (SELECT *, lag(amount) OVER (PARTITION BY product_id ORDER BY \"timestamp\", \"partition\", \"offset\") "
    "AS prev FROM d) SELECT product_id, count(*) AS versions, min(amount) AS min_amount, max(amount) AS max_amount, "
    "arg_min(amount, (\"timestamp\", \"partition\", \"offset\")) AS first_amount, "
    "arg_max_null(amount, (\"timestamp\", \"partition\", \"offset\")) AS last_amount, "
    "count(*) FILTER (WHERE prev IS NOT NULL AND prev <> amount) AS changes FROM o GROUP BY product_id"
)

DECODE_REQUEST_SQL = (
    f"WITH {REQUESTS_DECODED} SELECT \"partition\", \"offset\", type, query, user_id, product_id, "
    "event_time AS \"timestamp\", results_count FROM requests"
)

VIEW_FILTER_SQL = (
    f"WITH {REQUESTS_DECODED} SELECT \"partition\", \"offset\", user_id, product_id, event_time AS \"timestamp\" "
    "FROM requests WHERE type = 'view'"
)

INTERACTIONS_SQL = f"WITH {INTERACTIONS} SELECT user_id, product_id, rating FROM interactions"

SEARCH_LOG_STATS_SQL = (
    f"WITH {REQUESTS_DECODED} SELECT regexp_replace(regexp_replace(lower(query), '^\\s+|\\s+$', '', 'g'), "
    "'\\s+', ' ', 'g') AS query_text, count(*) AS searches, count(*) FILTER (WHERE results_count = 0) "
    "AS zero_results, avg(results_count) AS mean_results FROM requests WHERE type = 'search' "
    "AND query IS NOT NULL GROUP BY 1"
)

USER_ACTIVITY_SQL = (
    f"WITH {REQUESTS_DECODED}, r AS (SELECT type, \"timestamp\", {_valid_id('user_id')} AS uid, "
    f"CASE WHEN type = 'view' THEN {_valid_id('product_id')} END AS viewed FROM requests "
    "WHERE type IN ('view', 'recommendation_request')) SELECT uid AS user_id, "
    "count(*) FILTER (WHERE type = 'view') AS views, "
    "count(*) FILTER (WHERE type = 'recommendation_request') AS requests, count(DISTINCT viewed) AS products, "
    "min(\"timestamp\") AS first_seen, max(\"timestamp\") AS last_seen FROM r WHERE uid IS NOT NULL GROUP BY uid"
)

PRODUCT_VIEW_STATS_SQL = (
    f"WITH {INTERACTIONS} SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, product_id, count(*) AS views, "
    "count(DISTINCT user_id) AS viewers FROM interactions WHERE event_time IS NOT NULL GROUP BY 1, 2"
)

VIEW_COUNT_TOP5_SQL = (
    f"WITH {INTERACTIONS}, c AS (SELECT user_id, product_id, count(*) AS views FROM interactions "
    "GROUP BY 1, 2), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY views DESC, product_id) "
    "AS rank FROM c) SELECT user_id, rank::INTEGER AS rank, product_id, views FROM r WHERE rank <= 5"
)

RMSE_SQL = (
    f"WITH {INTERACTIONS}, c AS (SELECT user_id, product_id, count(*) AS n FROM interactions GROUP BY 1, 2) "
    "SELECT sqrt(avg(power(1.0 / c.n - i.rating, 2))) AS rmse, count(*) AS n "
    "FROM interactions i JOIN c USING (user_id, product_id)"
)

RECOMMENDATION_REQUEST_EVENT_SQL = (
    "SELECT query_id, 'recommendation_request' AS type, user_id FROM search_queries WHERE user_id IS NOT NULL"
)

BANNED_EXPOSURE_SQL = (
    f"WITH {REQUESTS_DECODED}, {DENYLIST}, "
    "mraw AS (SELECT decode(value) AS v FROM recommendation_records), "
    f"m AS (SELECT v, {_IS_OBJECT} AS is_obj FROM mraw), "
    "items AS (SELECT json_extract_string(unnest(json_extract(v, '$.products[*]')), '$.product_id') AS pid "
    "FROM m WHERE is_obj AND json_type(v, '$.products') = 'ARRAY' UNION ALL "
    "SELECT json_extract_string(unnest(json_extract(v, '$.recommendations[*]')), '$.product_id') "
    "FROM m WHERE is_obj AND json_type(v, '$.recommendations') = 'ARRAY'), "
    "v AS (SELECT product_id, count(*) AS views FROM requests WHERE type = 'view' GROUP BY 1), "
    "s AS (SELECT pid AS product_id, count(*) AS rec_slots FROM items GROUP BY 1) "
    "SELECT d.product_id, coalesce(v.views, 0)::BIGINT AS views, coalesce(s.rec_slots, 0)::BIGINT AS rec_slots "
    "FROM deny d LEFT JOIN v USING (product_id) LEFT JOIN s USING (product_id)"
)

# Counter samples spread over their four 60-second windows sliding by 15 s.
_WINDOWED_COUNTERS = (
    "s AS (SELECT DISTINCT metric, instance, topic, ts, value FROM metric_samples "
    "WHERE suffix(metric, '_total') AND value IS NOT NULL), "
    "w AS (SELECT s.*, to_timestamp((floor(epoch_us(ts) / 15000000) * 15 - k * 15)::DOUBLE) AS window_start "
    "FROM s, range(0, 4) t(k)), "
    "o AS (SELECT *, lag(value) OVER (PARTITION BY window_start, metric, instance, topic ORDER BY ts) AS prev "
    "FROM w), "
    "rates AS (SELECT window_start, metric, instance, topic, "
    "sum(CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END) "
    "/ ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate, count(DISTINCT ts) AS times "
    "FROM o GROUP BY ALL HAVING count(DISTINCT ts) >= 2)"
)

COUNTER_RATE_SQL = f"WITH {_WINDOWED_COUNTERS} SELECT window_start, metric, instance, topic, rate FROM rates"

MESSAGE_RATE_BY_TOPIC_SQL = (
    f"WITH {_WINDOWED_COUNTERS} SELECT window_start, topic, sum(rate) AS rate FROM rates "
    "WHERE metric = 'kafka_server_brokertopicmetrics_messagesin_total' GROUP BY 1, 2"
)

BYTE_RATES_SQL = (
    f"WITH {_WINDOWED_COUNTERS} SELECT window_start, "
    "sum(rate) FILTER (WHERE metric = 'kafka_server_brokertopicmetrics_bytesin_total') AS bytes_in, "
    "sum(rate) FILTER (WHERE metric = 'kafka_server_brokertopicmetrics_bytesout_total') AS bytes_out "
    "FROM rates WHERE metric IN ('kafka_server_brokertopicmetrics_bytesin_total', "
    "'kafka_server_brokertopicmetrics_bytesout_total') GROUP BY 1"
)

ACTIVE_CONTROLLERS_SQL = (
    "WITH g AS (SELECT instance, arg_max_null(ts, ts) AS ts, arg_max_null(value, ts) AS value FROM metric_samples "
    "WHERE metric = 'kafka_controller_kafkacontroller_activecontrollercount' AND value IS NOT NULL "
    "AND ts <= TIMESTAMPTZ '2026-03-16 03:00:00+00' GROUP BY instance) "
    "SELECT instance, ts, value, sum(value) OVER () AS total FROM g"
)

TRAFFIC_DASHBOARD_SQL = (
    f"WITH {_WINDOWED_COUNTERS}, "
    "gs AS (SELECT instance, ts, value FROM metric_samples "
    "WHERE metric = 'kafka_controller_kafkacontroller_activecontrollercount' AND value IS NOT NULL), "
    "gw AS (SELECT gs.*, to_timestamp((floor(epoch_us(ts) / 15000000) * 15 - k * 15)::DOUBLE) AS window_start "
    "FROM gs, range(0, 4) t(k)), "
    "gl AS (SELECT window_start, instance, arg_max_null(value, ts) AS last FROM gw GROUP BY 1, 2) "
    "SELECT window_start, 'messages_in' AS panel, topic AS label, sum(rate) AS value FROM rates "
    "WHERE metric = 'kafka_server_brokertopicmetrics_messagesin_total' GROUP BY 1, 3 "
    "UNION ALL SELECT window_start, 'bytes_in', '', sum(rate) FROM rates "
    "WHERE metric = 'kafka_server_brokertopicmetrics_bytesin_total' GROUP BY 1 "
    "UNION ALL SELECT window_start, 'bytes_out', '', sum(rate) FROM rates "
    "WHERE metric = 'kafka_server_brokertopicmetrics_bytesout_total' GROUP BY 1 "
    "UNION ALL SELECT window_start, 'active_controllers', '', sum(last) FROM gl GROUP BY 1"
)

METRIC_NORMALIZE_SQL = (
    "WITH m AS (SELECT *, CASE "
    "WHEN regexp_full_match(bean, 'kafka.server<type=(.+), name=(.+)><>Value') "
    "THEN regexp_replace(bean, '^kafka.server<type=(.+), name=(.+)><>Value$', 'kafka_server_\\1_\\2') "
    "WHEN regexp_full_match(bean, 'kafka.network<type=(.+), name=(.+)><>Value') "
    "THEN regexp_replace(bean, '^kafka.network<type=(.+), name=(.+)><>Value$', 'kafka_network_\\1_\\2') "
    "END AS raw_name FROM jmx_readings WHERE value IS NOT NULL) "
    "SELECT regexp_replace(lower(raw_name), '[^a-z0-9_:]', '_', 'g') AS metric, instance, '1' AS kafka_id, "
    "ts, value FROM m WHERE raw_name IS NOT NULL"
)

# The current moderated catalog (newest version per id, minus deny-listed ids).
_CORPUS = (
    f"{PRODUCT_RECORDS_DECODED}, {DENYLIST}, "
    "latest AS (SELECT product_id, arg_max_null(name, (\"timestamp\", \"partition\", \"offset\")) AS name, "
    "arg_max_null(description, (\"timestamp\", \"partition\", \"offset\")) AS description, "
    "arg_max_null(brand, (\"timestamp\", \"partition\", \"offset\")) AS brand, "
    "arg_max_null(category, (\"timestamp\", \"partition\", \"offset\")) AS category, "
    "arg_max_null(amount, (\"timestamp\", \"partition\", \"offset\")) AS amount, "
    "arg_max_null(currency, (\"timestamp\", \"partition\", \"offset\")) AS currency "
    "FROM products WHERE product_id IS NOT NULL GROUP BY product_id), "
    "corpus AS (SELECT * FROM latest l WHERE NOT EXISTS (SELECT 1 FROM deny d WHERE d.product_id = l.product_id))"
)

# Postings with BM25 statistics over the four searched fields.
_INDEX = (
    f"{_CORPUS}, "
    "ft AS (SELECT product_id, 'name' AS field, regexp_extract_all(lower(name), '[\\p{L}\\p{N}]+') AS toks "
    "FROM corpus UNION ALL SELECT product_id, 'description', "
    "regexp_extract_all(lower(description), '[\\p{L}\\p{N}]+') FROM corpus UNION ALL "
    "SELECT product_id, 'brand', regexp_extract_all(lower(brand), '[\\p{L}\\p{N}]+') FROM corpus UNION ALL "
    "SELECT product_id, 'category', regexp_extract_all(lower(category), '[\\p{L}\\p{N}]+') FROM corpus), "
    "ftl AS (SELECT product_id, field, toks, len(toks) AS len FROM ft WHERE len(toks) > 0), "
    "post AS (SELECT product_id, field, term, len, count(*) AS tf FROM "
    "(SELECT product_id, field, len, unnest(toks) AS term FROM ftl) GROUP BY ALL), "
    "fstat AS (SELECT field, count(*) AS n_docs, avg(len) AS avg_len FROM ftl GROUP BY field), "
    "dfs AS (SELECT field, term, count(*) AS df FROM post GROUP BY ALL), "
    "idx AS (SELECT p.product_id, p.field, p.term, p.tf, p.len, s.n_docs, d.df, s.avg_len "
    "FROM post p JOIN dfs d USING (field, term) JOIN fstat s USING (field))"
)

SEARCH_INDEX_SQL = f"WITH {_INDEX} SELECT * FROM idx"

# Query-product BM25 scores, best field wins (name boosted 3x).
_SCORES = (
    f"{_INDEX}, "
    "qt AS (SELECT query_id, unnest(regexp_extract_all(lower(query), '[\\p{L}\\p{N}]+')) AS term "
    "FROM search_queries WHERE query IS NOT NULL), "
    "fs AS (SELECT q.query_id, i.product_id, i.field, "
    "sum(CASE WHEN i.field = 'name' THEN 3.0 ELSE 1.0 END * ln(1 + (i.n_docs - i.df + 0.5) / (i.df + 0.5)) "
    "* i.tf * 2.2 / (i.tf + 1.2 * (0.25 + 0.75 * i.len / i.avg_len))) AS fscore "
    "FROM qt q JOIN idx i USING (term) GROUP BY q.query_id, i.product_id, i.field), "
    "sc AS (SELECT query_id, product_id, max(fscore) AS score FROM fs GROUP BY query_id, product_id "
    "HAVING max(fscore) > 0)"
)

SEARCH_SCORE_SQL = f"WITH {_SCORES} SELECT query_id, product_id, score FROM sc"

SEARCH_TOP_K_SQL = (
    f"WITH {_SCORES}, r AS (SELECT *, row_number() OVER (PARTITION BY query_id "
    "ORDER BY round(score, 6) DESC, product_id) AS rank FROM sc) "
    "SELECT r.query_id, r.rank::INTEGER AS rank, r.product_id, r.score, c.name, c.amount, c.currency "
    "FROM r JOIN corpus c USING (product_id) WHERE r.rank <= 10"
)

SEARCH_RESULTS_COUNT_SQL = (
    f"WITH {_SCORES}, n AS (SELECT query_id, least(count(*), 10) AS hits FROM sc GROUP BY 1) "
    "SELECT q.query_id, coalesce(n.hits, 0)::BIGINT AS results_count FROM search_queries q "
    "LEFT JOIN n USING (query_id)"
)

SEARCH_EVENT_SQL = (
    f"WITH {_SCORES}, n AS (SELECT query_id, least(count(*), 10) AS hits FROM sc GROUP BY 1) "
    "SELECT q.query_id, 'search' AS type, q.query, coalesce(n.hits, 0)::INTEGER AS results_count "
    "FROM search_queries q LEFT JOIN n USING (query_id)"
)

SEARCH_ZERO_RESULT_TERMS_SQL = (
    f"WITH {_INDEX}, {REQUESTS_DECODED}, "
    "st AS (SELECT unnest(list_distinct(regexp_extract_all(lower(query), '[\\p{L}\\p{N}]+'))) AS term "
    "FROM requests WHERE type = 'search' AND query IS NOT NULL) "
    "SELECT term, count(*) AS searches FROM st WHERE NOT EXISTS (SELECT 1 FROM idx WHERE idx.term = st.term) "
    "GROUP BY term"
)

EVENT_LATENESS_SQL = (
    f"WITH {REQUESTS_DECODED}, v AS (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, "
    "(epoch_us(\"timestamp\") - epoch_us(event_time)) / 1e6 AS delay FROM requests "
    "WHERE type = 'view' AND event_time IS NOT NULL) "
    "SELECT day, count(*) AS views, count(*) FILTER (WHERE delay > 600) AS late_views, "
    "max(delay) AS max_delay_seconds FROM v GROUP BY day"
)

FEED_FRESHNESS_SQL = (
    f"WITH {PRODUCT_RECORDS_DECODED}, d AS (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * "
    "FROM products WHERE product_id IS NOT NULL), "
    "n AS (SELECT product_id, count(*) AS versions, "
    "arg_max_null(updated_at, (\"timestamp\", \"partition\", \"offset\")) AS updated_at, "
    "max(\"timestamp\") AS arrived_at FROM d GROUP BY product_id) "
    "SELECT product_id, versions, updated_at, arrived_at, "
    "(epoch_us(arrived_at) - epoch_us(updated_at)) / 1e6 AS stale_seconds FROM n"
)

# Views with an event time, replayed records once.
_TIMED_VIEWS = (
    f"{REQUESTS_DECODED}, timed AS (SELECT DISTINCT ON (topic, \"partition\", \"offset\") "
    f"{_valid_id('user_id')} AS uid, {_valid_id('product_id')} AS pid, event_time AS t FROM requests WHERE type = 'view'), "
    "views AS (SELECT * FROM timed WHERE uid IS NOT NULL AND pid IS NOT NULL AND t IS NOT NULL)"
)

VIEWS_BY_PRICE_SQL = (
    f"WITH {PRODUCT_RECORDS_DECODED}, {_TIMED_VIEWS}, "
    "d AS (SELECT DISTINCT topic, \"partition\" AS p, \"offset\" AS o, \"timestamp\" AS ts, product_id, amount FROM products "
    "WHERE product_id IS NOT NULL AND amount IS NOT NULL), "
    "l AS (SELECT *, lag(amount) OVER (PARTITION BY product_id ORDER BY ts, p, o) AS prev FROM d), "
    "s AS (SELECT *, row_number() OVER w AS stretch, lead(ts) OVER w AS valid_to FROM l "
    "WHERE prev IS NULL OR prev <> amount WINDOW w AS (PARTITION BY product_id ORDER BY ts, p, o)) "
    "SELECT s.product_id, stretch, any_value(amount) AS amount, any_value(ts) AS valid_from, any_value(valid_to) AS valid_to, "
    "count(v.t) AS views FROM s LEFT JOIN views v ON v.pid::VARCHAR = s.product_id AND v.t >= s.ts "
    "AND (s.valid_to IS NULL OR v.t < s.valid_to) GROUP BY s.product_id, stretch"
)

RECOMMENDATION_OUTCOMES_SQL = (
    f"WITH {_records('recommendation_records', 'm')}, {_TIMED_VIEWS}, "
    f"one AS (SELECT DISTINCT ON (topic, \"partition\", \"offset\") *, {_text('$.user_id')} AS user_text FROM mrec WHERE is_obj), "
    f"msg AS (SELECT *, {_valid_id('user_text')} AS u FROM one), "
    "span AS (SELECT *, lead(\"timestamp\") OVER (PARTITION BY u ORDER BY \"timestamp\", \"partition\", \"offset\") AS until "
    "FROM msg WHERE u IS NOT NULL), "
    "lists AS (SELECT *, CASE WHEN json_type(v, '$.products') = 'ARRAY' THEN json_extract(v, '$.products[*]') "
    "ELSE json_extract(v, '$.recommendations[*]') END AS list FROM span), "
    "items AS (SELECT u, \"timestamp\" AS ts, until, unnest(list) AS item, generate_subscripts(list, 1) AS position FROM lists), "
    "ids AS (SELECT *, json_extract_string(item, '$.product_id') AS id_text FROM items), "
    f"i AS (SELECT *, {_valid_id('id_text')} AS pid FROM ids) "
    "SELECT CAST(ts AS DATE) AS day, position::INTEGER AS position, count(*) AS items, "
    "count(*) FILTER (EXISTS (SELECT 1 FROM views v WHERE v.uid = i.u AND v.pid = i.pid AND v.t >= i.ts "
    "AND (i.until IS NULL OR v.t < i.until))) AS viewed, "
    "count(*) FILTER (EXISTS (SELECT 1 FROM views v WHERE v.uid = i.u AND v.pid = i.pid AND v.t < i.ts)) AS known "
    "FROM i GROUP BY 1, 2"
)

SEARCH_CONVERSION_SQL = (
    f"WITH {_TIMED_VIEWS}, hits AS ({SEARCH_TOP_K_SQL}), "
    f"q AS (SELECT query_id, user_id, asked_at, {_valid_id('user_id')} AS u FROM search_queries WHERE user_id IS NOT NULL), "
    "nxt AS (SELECT a.query_id, min(b.asked_at) AS until FROM q a JOIN q b ON a.u = b.u AND b.asked_at > a.asked_at GROUP BY 1), "
    "hv AS (SELECT DISTINCT h.query_id, h.rank FROM hits h JOIN q USING (query_id) LEFT JOIN nxt USING (query_id) "
    "JOIN views v ON v.uid = q.u AND v.pid::VARCHAR = h.product_id AND v.t >= q.asked_at AND (until IS NULL OR v.t < until)) "
    "SELECT query_id, user_id, (SELECT count(*) FROM hits h WHERE h.query_id = q.query_id) AS hits, "
    "(SELECT count(*) FROM hv WHERE hv.query_id = q.query_id) AS viewed, "
    "(SELECT min(rank) FROM hv WHERE hv.query_id = q.query_id) AS first_rank FROM q"
)

MODERATION_REPLAY_SQL = (
    f"WITH {PRODUCT_RECORDS_DECODED}, {DENYLIST}, j AS (SELECT p.*, (SELECT arg_max(command, (issued_at, command_id)) "
    "FROM ban_commands c WHERE c.product_id = p.product_id AND c.command IN ('ban', 'unban') AND c.issued_at <= p.\"timestamp\") AS last, "
    "EXISTS (SELECT 1 FROM deny d WHERE d.product_id = p.product_id) AS listed FROM products p) "
    "SELECT \"partition\", \"offset\", product_id, name, CASE WHEN last IS NULL THEN NOT listed ELSE last = 'unban' END AS accepted FROM j"
)

ALSO_VIEWED_SQL = (
    f"WITH {INTERACTIONS}, {DENYLIST}, newest AS ({CATALOG_LATEST_SQL}), v AS (SELECT DISTINCT user_id AS u, product_id AS p FROM interactions), "
    "n AS (SELECT count(DISTINCT u)::DOUBLE AS n FROM v), c AS (SELECT p, count(*) AS c FROM v GROUP BY p), "
    "both_viewed AS (SELECT a.p, b.p AS q, count(*) AS k FROM v a JOIN v b ON a.u = b.u AND a.p != b.p GROUP BY ALL HAVING count(*) >= 2), "
    "cells AS (SELECT b.p, b.q, b.k, x.c AS r, y.c AS s, n FROM both_viewed b JOIN c x ON x.p = b.p JOIN c y ON y.p = b.q, n WHERE b.k * n > x.c * y.c), "
    "scored AS (SELECT p, q, k, round(2 * (k * ln(k * n / (r * s)) + CASE WHEN r > k THEN (r - k) * ln((r - k) * n / (r * (n - s))) ELSE 0 END "
    "+ CASE WHEN s > k THEN (s - k) * ln((s - k) * n / ((n - r) * s)) ELSE 0 END "
    "+ CASE WHEN n - r - s + k > 0 THEN (n - r - s + k) * ln((n - r - s + k) * n / ((n - r) * (n - s))) ELSE 0 END), 6) AS score FROM cells) "
    "SELECT p AS product_id, row_number() OVER (PARTITION BY p ORDER BY score DESC, q) AS rank, q AS related_id, k AS common, score, name "
    "FROM scored JOIN newest ON newest.product_id = q::VARCHAR WHERE newest.product_id NOT IN (SELECT product_id FROM deny) QUALIFY rank <= 10"
)

FEED_TO_ARCHIVE_SQL = (
    f"WITH {DENYLIST}, listed AS (SELECT * FROM catalog WHERE product_id NOT IN (SELECT product_id FROM deny)), "
    "draws AS (SELECT *, 1 + row_number() OVER (PARTITION BY product_id ORDER BY drawn_at, adjustment_id) AS version FROM price_adjustments) "
    "SELECT product_id, store_id, 1::BIGINT AS version, NULL::BIGINT AS adjustment_id, price.amount, price.currency, stock.available FROM listed "
    "UNION ALL SELECT product_id, store_id, version, adjustment_id, CASE WHEN price_factor IS NULL OR NOT isfinite(price.amount) THEN price.amount "
    "ELSE round(price.amount::DECIMAL(27, 8) * price_factor, 2)::DOUBLE END, price.currency, "
    "CASE WHEN stock IS NOT NULL THEN coalesce(d.available, stock.available) END FROM listed JOIN draws d USING (product_id)"
)

VIEW_SESSIONS_SQL = (
    f"WITH {_TIMED_VIEWS}, b AS (SELECT *, lag(t) OVER (PARTITION BY uid ORDER BY t) AS before FROM views), "
    "n AS (SELECT *, count(*) FILTER (before IS NULL OR t - before >= INTERVAL 30 MINUTE) OVER (PARTITION BY uid ORDER BY t) AS visit FROM b) "
    "SELECT uid AS user_id, min(t) AS started, max(t) AS ended, count(*) AS views, count(DISTINCT pid) AS products FROM n GROUP BY uid, visit"
)

TRAFFIC_ALERTS_SQL = (
    f"WITH m AS ({MESSAGE_RATE_BY_TOPIC_SQL}), r AS (SELECT topic, window_start, round(rate, 6) AS rate, "
    "floor(epoch(window_start) / 15)::BIGINT AS place, floor(epoch(window_start) / 3600)::BIGINT % 168 AS hour FROM m), "
    "u AS (SELECT topic, hour, quantile_disc(rate, 0.25) AS q1, quantile_disc(rate, 0.75) AS q3 FROM r GROUP BY ALL), "
    "k AS (SELECT r.*, CASE WHEN rate < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN rate > q3 + 1.5 * (q3 - q1) THEN 'high' END AS kind "
    "FROM r JOIN u ON r.hour = u.hour AND r.topic IS NOT DISTINCT FROM u.topic), "
    "i AS (SELECT *, place - row_number() OVER (PARTITION BY topic, kind ORDER BY place) AS run FROM k WHERE kind IS NOT NULL) "
    "SELECT topic, min(window_start) AS started, max(window_start) AS ended, kind, count(*) AS windows, "
    "CASE kind WHEN 'low' THEN min(rate) ELSE max(rate) END AS extreme FROM i GROUP BY topic, kind, run"
)

ARCHIVE_BY_DAY_SQL = (
    f"WITH {PRODUCT_RECORDS_DECODED}, {DENYLIST}, kept AS (SELECT * FROM products p WHERE NOT EXISTS (SELECT 1 FROM deny d WHERE d.product_id = p.product_id)) "
    "SELECT (\"timestamp\")::DATE AS day, count(DISTINCT (topic, \"partition\", \"offset\")) AS records, "
    "count(*) - count(DISTINCT (topic, \"partition\", \"offset\")) AS copies, count(DISTINCT product_id) AS products FROM kept GROUP BY 1"
)

ORACLE_SQL: dict[str, str] = {
    "traffic_alerts": TRAFFIC_ALERTS_SQL,
    "catalog_scan": CATALOG_SCAN_SQL,
    "denylist_scan": DENYLIST_SCAN_SQL,
    "denylist_list": DENYLIST_SCAN_SQL,
    "denylist_ban": DENYLIST_BAN_SQL,
    "denylist_unban": DENYLIST_UNBAN_SQL,
    "denylist_save": DENYLIST_SAVE_SQL,
    "denylist_command_replay": DENYLIST_REPLAY_SQL,
    "denylist_command_status": DENYLIST_STATUS_SQL,
    "reprice": REPRICE_SQL,
    "restock": RESTOCK_SQL,
    "sellable_catalog": SELLABLE_CATALOG_SQL,
    "product_display": PRODUCT_DISPLAY_SQL,
    "catalog_latest": CATALOG_LATEST_SQL,
    "moderate_products": MODERATE_PRODUCTS_SQL,
    "rejected_products": REJECTED_PRODUCTS_SQL,
    "delivery_summary": DELIVERY_SUMMARY_SQL,
    "price_history": PRICE_HISTORY_SQL,
    "view_count_top5": VIEW_COUNT_TOP5_SQL,
    "rmse": RMSE_SQL,
    "banned_exposure": BANNED_EXPOSURE_SQL,
    "counter_rate": COUNTER_RATE_SQL,
    "message_rate_by_topic": MESSAGE_RATE_BY_TOPIC_SQL,
    "byte_rates": BYTE_RATES_SQL,
    "active_controllers": ACTIVE_CONTROLLERS_SQL,
    "traffic_dashboard": TRAFFIC_DASHBOARD_SQL,
    "metric_normalize": METRIC_NORMALIZE_SQL,
    "feed_freshness": FEED_FRESHNESS_SQL,
    "views_by_price": VIEWS_BY_PRICE_SQL,
    "recommendation_outcomes": RECOMMENDATION_OUTCOMES_SQL,
    "moderation_replay": MODERATION_REPLAY_SQL,
    "also_viewed": ALSO_VIEWED_SQL,
}
