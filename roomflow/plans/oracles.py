"""DuckDB statements of what the jobs return, over the tables registered as
views under their own names (``wire_messages``, ``clickstream_flat``,
``clickstream_nested``).  Tests run each job and its statement on the same
tables and compare the results as multisets.  The statements restate each
rule directly in SQL, independently of the Spark code.
"""

# --- shared building blocks -------------------------------------------------

# Messages decoded into the sixteen typed fields, with position and send time.
PARSED_MESSAGES_CTE = r"""
decoded AS (
    SELECT "partition", "offset", "timestamp" AS sent_at, value,
           try(decode(value)) AS txt
    FROM wire_messages
),
objects AS (
    SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS usable
    FROM decoded
),
texts AS (
    SELECT "partition", "offset", sent_at, value, usable,
           json_extract_string(CASE WHEN usable THEN txt END, [
               '$.user_id', '$.session_id', '$.timestamp', '$.event_type', '$.booking_id',
               '$.check_in_date', '$.check_out_date', '$.hotel_id', '$.item_id', '$.location',
               '$.num_guests', '$.page_url', '$.payment_method', '$.price', '$.room_type',
               '$.total_price']) AS f
    FROM objects
),
parsed AS (
    SELECT "partition", "offset", sent_at, value, usable,
           f[1] AS user_id, f[2] AS session_id,
           CASE WHEN regexp_full_match(f[3], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(f[3] AS TIMESTAMP) END AS "timestamp",
           f[4] AS event_type, f[5] AS booking_id, f[6] AS check_in_date, f[7] AS check_out_date,
           f[8] AS hotel_id, f[9] AS item_id, f[10] AS location,
           CASE WHEN regexp_full_match(f[11], '\s*[+-]?\d+\s*') THEN try_cast(f[11] AS INTEGER) END AS num_guests,
           f[12] AS page_url, f[13] AS payment_method,
           CASE WHEN regexp_full_match(f[14], '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(f[14] AS DOUBLE) END AS price,
           f[15] AS room_type,
           CASE WHEN regexp_full_match(f[16], '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(f[16] AS DOUBLE) END AS total_price
    FROM texts
),
e AS (
    SELECT * REPLACE (CASE event_type WHEN 'search_hotels' THEN 'search'
                                      WHEN 'complete_booking' THEN 'booking'
                                      ELSE event_type END AS event_type)
    FROM parsed
)
"""

EVENT_COLUMNS = (
    'user_id, session_id, "timestamp", event_type, booking_id, check_in_date, check_out_date, '
    "hotel_id, item_id, location, num_guests, page_url, payment_method, price, room_type, total_price"
)

RANGE = "\"timestamp\" BETWEEN TIMESTAMP '2026-03-05 00:00:00' AND TIMESTAMP '2026-03-05 23:59:59'"

# Searches and bookings the windowed aggregate counts, with their window.
COUNTED_CTE = PARSED_MESSAGES_CTE + r""",
counted AS (
    SELECT *, time_bucket(INTERVAL 50 MINUTE, "timestamp", TIMESTAMP '1970-01-01') AS "time"
    FROM e
    WHERE event_type IN ('search', 'booking') AND location IS NOT NULL AND "timestamp" IS NOT NULL
)
"""

# Counted rows assessed against the watermark of their 10-minute send batch.
def assessed_cte(batch_expr: str) -> str:
    """Counted rows assessed per batch, the changelog and its latest rows, for
    batches given by ``batch_expr`` over the parsed messages."""
    return PARSED_MESSAGES_CTE + r""",
batched AS (
    SELECT *, CAST(""" + batch_expr + r""" AS BIGINT) AS batch_id,
           coalesce(event_type IN ('search', 'booking') AND location IS NOT NULL AND "timestamp" IS NOT NULL, false) AS is_counted
    FROM e
),
batches AS (
    SELECT batch_id, count(*) AS messages, count(*) FILTER (WHERE is_counted) AS counted,
           max(CASE WHEN is_counted THEN "timestamp" END) AS max_event
    FROM batched GROUP BY batch_id
),
marks AS (
    SELECT batch_id, messages, counted,
           max(max_event) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 30 MINUTE AS watermark
    FROM batches
),
assessed AS (
    SELECT b.*, m.watermark,
           time_bucket(INTERVAL 50 MINUTE, b."timestamp", TIMESTAMP '1970-01-01') AS "time",
           (m.watermark IS NULL OR time_bucket(INTERVAL 50 MINUTE, b."timestamp", TIMESTAMP '1970-01-01')
                + INTERVAL 50 MINUTE > m.watermark) AS accepted
    FROM batched b JOIN marks m USING (batch_id)
    WHERE b.is_counted
),
changelog AS (
    SELECT batch_id, "time", location AS destination_name,
           CAST(sum(s) OVER k AS BIGINT) AS search_volume,
           CAST(sum(b) OVER k AS BIGINT) AS bookings_volume,
           coalesce(CAST(sum(v) OVER k AS DOUBLE), 0.0) AS sales_volume
    FROM (
        SELECT batch_id, "time", location,
               count(*) FILTER (WHERE event_type = 'search') AS s,
               count(*) FILTER (WHERE event_type = 'booking') AS b,
               sum(CASE WHEN event_type = 'booking' THEN CAST(total_price AS DECIMAL(18,6)) END) AS v
        FROM assessed WHERE accepted GROUP BY batch_id, "time", location
    )
    WINDOW k AS (PARTITION BY "time", location ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
latest AS (
    SELECT * FROM changelog
    QUALIFY row_number() OVER (PARTITION BY "time", destination_name ORDER BY batch_id DESC) = 1
)
"""


# Batches of the 10-minute processing-time trigger, by send time.
ASSESSED_CTE = assessed_cte("floor(epoch_us(sent_at) / 600000000)")

# Session events in session order (event time, then partition, then offset).
ORDERED_CTE = PARSED_MESSAGES_CTE + r""",
ordered AS (
    SELECT * FROM e WHERE session_id IS NOT NULL AND "timestamp" IS NOT NULL
)
"""

# The flat export with its event time parsed.
FLAT_CTE = r"""
flat AS (
    SELECT user_id, session_id,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast("timestamp" AS TIMESTAMP) END AS "timestamp",
           event_type, booking_id, check_in_date, check_out_date, hotel_id, item_id, location,
           num_guests, page_url, payment_method, price, room_type, total_price
    FROM clickstream_flat
),
rebased AS (
    SELECT flat.*, make_timestamp(epoch_us(flat."timestamp")
               + (epoch_us(TIMESTAMP '2026-06-01 00:00:00') - epoch_us(t.t1))) AS adjusted_timestamp
    FROM flat, (SELECT min("timestamp") AS t1 FROM flat) t
)
"""

STAY_DAYS = r"""CAST(floor((epoch_us(
        CASE WHEN regexp_full_match(check_out_date, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?')
             THEN try_cast(check_out_date AS TIMESTAMP) END)
      - epoch_us(
        CASE WHEN regexp_full_match(check_in_date, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?')
             THEN try_cast(check_in_date AS TIMESTAMP) END)) / 86400000000.0) AS BIGINT)"""

# --- statements per job ------------------------------------------------------

PARSED_MESSAGES_SQL = "WITH " + PARSED_MESSAGES_CTE + (
    'SELECT "partition", "offset", ' + EVENT_COLUMNS.replace("event_type", "event_type", 1) + " FROM parsed"
)

EVENTS_PER_TYPE_SQL = "WITH " + PARSED_MESSAGES_CTE + "SELECT event_type, count(*) AS events FROM e GROUP BY event_type"

DESTINATION_WINDOW_STATS_SQL = "WITH " + COUNTED_CTE + """
SELECT "time", location AS destination_name,
       count(*) FILTER (WHERE event_type = 'search') AS search_volume,
       count(*) FILTER (WHERE event_type = 'booking') AS bookings_volume,
       coalesce(CAST(sum(CASE WHEN event_type = 'booking' THEN CAST(total_price AS DECIMAL(18,6)) END) AS DOUBLE), 0.0) AS sales_volume
FROM counted GROUP BY "time", location
"""

# A streaming merge that drains the topic in one trigger writes every key in batch 0.
STREAM_CURRENT_STATS_SQL = "SELECT CAST(0 AS BIGINT) AS batch_id, * FROM (" + DESTINATION_WINDOW_STATS_SQL + ")"

BOOKINGS_PER_DESTINATION_SQL = "WITH " + PARSED_MESSAGES_CTE + f"""
SELECT location, count(*) AS count FROM e
WHERE event_type = 'booking' AND location IS NOT NULL AND {RANGE}
GROUP BY location
"""

TOP_SEARCH_DESTINATIONS_SQL = "WITH " + PARSED_MESSAGES_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, location) AS INTEGER) AS rank, location, count
FROM (SELECT location, count(*) AS count FROM e
      WHERE event_type = 'search' AND location IS NOT NULL AND {RANGE} GROUP BY location)
QUALIFY rank <= 3
"""

TOP_BOOKING_CITY_SQL = "WITH " + PARSED_MESSAGES_CTE + f"""
SELECT location, count(*) AS count FROM e
WHERE event_type = 'booking' AND location IS NOT NULL AND {RANGE}
GROUP BY location ORDER BY count DESC, location LIMIT 1
"""

TOP_SEARCH_CITY_SQL = "WITH " + PARSED_MESSAGES_CTE + f"""
SELECT location, count(*) AS count FROM e
WHERE event_type = 'search' AND location IS NOT NULL AND {RANGE}
GROUP BY location ORDER BY count DESC, location LIMIT 1
"""

BOOKING_STAY_DAYS_SQL = "WITH " + PARSED_MESSAGES_CTE + f"""
SELECT "partition", "offset", location, check_in_date, check_out_date, {STAY_DAYS} AS stay_days
FROM e WHERE event_type = 'booking'
"""

AVERAGE_STAY_SQL = "WITH " + PARSED_MESSAGES_CTE + f"""
SELECT location, CAST(sum(d) AS BIGINT) AS total_days, count(*) AS bookings, sum(d) / count(*) AS avg_days
FROM (SELECT location, {STAY_DAYS} AS d FROM e
      WHERE event_type = 'booking' AND location IS NOT NULL AND check_in_date IS NOT NULL
        AND check_out_date IS NOT NULL AND {RANGE})
WHERE d >= 0 GROUP BY location
"""

STAY_LENGTHS_SQL = "WITH " + PARSED_MESSAGES_CTE + f"""
SELECT location, d AS stay_days, count(*) AS bookings
FROM (SELECT location, {STAY_DAYS} AS d FROM e WHERE event_type = 'booking' AND location IS NOT NULL)
WHERE d >= 0 GROUP BY location, d
"""

LEAD_TIME_SQL = "WITH " + PARSED_MESSAGES_CTE + r"""
SELECT location, count(*) AS bookings, sum(lead) / count(*) AS avg_lead_days,
       min(lead) AS min_lead_days, max(lead) AS max_lead_days
FROM (SELECT location, CAST(floor((epoch_us(
             CASE WHEN regexp_full_match(check_in_date, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?')
                  THEN try_cast(check_in_date AS TIMESTAMP) END) - epoch_us("timestamp")) / 86400000000.0) AS BIGINT) AS lead
      FROM e WHERE event_type = 'booking' AND location IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE lead IS NOT NULL GROUP BY location
"""

SALES_RANK_SQL = "WITH " + PARSED_MESSAGES_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY round(sales, 2) DESC, bookings DESC, location) AS INTEGER) AS rank,
       location, bookings, sales
FROM (SELECT location, count(*) AS bookings, coalesce(CAST(sum(CAST(total_price AS DECIMAL(18,6))) AS DOUBLE), 0.0) AS sales FROM e
      WHERE event_type = 'booking' AND location IS NOT NULL AND {RANGE} GROUP BY location)
"""

CONVERSION_SQL = "WITH " + PARSED_MESSAGES_CTE + f"""
SELECT location, searches, bookings, CASE WHEN searches > 0 THEN bookings / searches END AS conversion
FROM (SELECT location, count(*) FILTER (WHERE event_type = 'search') AS searches,
             count(*) FILTER (WHERE event_type = 'booking') AS bookings
      FROM e WHERE event_type IN ('search', 'booking') AND location IS NOT NULL AND {RANGE}
      GROUP BY location)
"""

WINDOW_LEADER_SQL = "WITH " + COUNTED_CTE + """,
stats AS (
    SELECT "time", location AS destination_name,
           count(*) FILTER (WHERE event_type = 'booking') AS bookings_volume,
           coalesce(CAST(sum(CASE WHEN event_type = 'booking' THEN CAST(total_price AS DECIMAL(18,6)) END) AS DOUBLE), 0.0) AS sales_volume
    FROM counted GROUP BY "time", location
)
SELECT * FROM stats WHERE bookings_volume > 0
QUALIFY row_number() OVER (PARTITION BY "time" ORDER BY bookings_volume DESC, round(sales_volume, 2) DESC, destination_name) = 1
"""

DAILY_DESTINATION_SQL = "WITH " + COUNTED_CTE + """
SELECT CAST("timestamp" AS DATE) AS day, location,
       count(*) FILTER (WHERE event_type = 'search') AS searches,
       count(*) FILTER (WHERE event_type = 'booking') AS bookings,
       coalesce(CAST(sum(CASE WHEN event_type = 'booking' THEN CAST(total_price AS DECIMAL(18,6)) END) AS DOUBLE), 0.0) AS sales,
       count(DISTINCT user_id) AS users
FROM counted GROUP BY 1, 2
"""

USER_ACTIVITY_SQL = "WITH " + PARSED_MESSAGES_CTE + """
SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_type = 'search') AS searches,
       count(*) FILTER (WHERE event_type = 'booking') AS bookings,
       coalesce(CAST(sum(CASE WHEN event_type = 'booking' THEN CAST(total_price AS DECIMAL(18,6)) END) AS DOUBLE), 0.0) AS sales,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM e WHERE user_id IS NOT NULL GROUP BY user_id
"""

ROOM_PRICES_SQL = "WITH " + PARSED_MESSAGES_CTE + """
SELECT room_type, count(*) AS carts, count(price) AS priced,
       CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) / count(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM e WHERE event_type = 'add_to_cart' GROUP BY room_type
"""

HOTEL_VIEWS_SQL = "WITH " + PARSED_MESSAGES_CTE + """
SELECT hotel_id,
       count(*) FILTER (WHERE event_type = 'view_hotel_details') AS views,
       count(DISTINCT CASE WHEN event_type = 'view_hotel_details' THEN session_id END) AS view_sessions,
       count(*) FILTER (WHERE event_type = 'booking') AS bookings
FROM e WHERE hotel_id IS NOT NULL AND event_type IN ('view_hotel_details', 'booking')
GROUP BY hotel_id
"""

PAYMENT_MIX_SQL = "WITH " + PARSED_MESSAGES_CTE + """,
booked AS (SELECT DISTINCT session_id FROM e WHERE event_type = 'booking' AND session_id IS NOT NULL)
SELECT p.payment_method, count(*) AS events, count(DISTINCT p.session_id) AS sessions,
       count(DISTINCT CASE WHEN b.session_id IS NOT NULL THEN p.session_id END) AS booked_sessions
FROM e p LEFT JOIN booked b ON p.session_id = b.session_id
WHERE p.event_type = 'add_payment_info'
GROUP BY p.payment_method
"""

ARRIVAL_LAG_SQL = "WITH " + PARSED_MESSAGES_CTE + """
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS messages,
       count(*) FILTER (WHERE (epoch_us(sent_at) - epoch_us("timestamp")) / 1e6 > 1800) AS over_watermark,
       max((epoch_us(sent_at) - epoch_us("timestamp")) / 1e6) AS max_lag_seconds
FROM parsed WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

FIRST_SENT_COPY_SQL = """
SELECT "partition", "offset", "timestamp", value FROM wire_messages WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1
"""

REPEATED_PAYLOADS_SQL = """
SELECT value, count(*) AS copies, min("timestamp") AS first_sent, max("timestamp") AS last_sent
FROM wire_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

MESSAGE_TOTALS_SQL = """
SELECT count(*) AS messages, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM wire_messages
"""

OUTCOME_CTE = PARSED_MESSAGES_CTE + """,
outcomes AS (
    SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                   WHEN NOT usable THEN 'not_json'
                   WHEN "timestamp" IS NULL THEN 'bad_timestamp'
                   ELSE 'ok' END AS outcome
    FROM parsed
)
"""

OUTCOME_COUNTS_SQL = "WITH " + OUTCOME_CTE + "SELECT outcome, count(*) AS messages FROM outcomes GROUP BY outcome"

QUARANTINED_SQL = "WITH " + OUTCOME_CTE + """
SELECT "partition", "offset", sent_at AS "timestamp", value, outcome FROM outcomes WHERE outcome <> 'ok'
"""

SESSION_FLOWS_SQL = "WITH " + PARSED_MESSAGES_CTE + """
SELECT flow, count(*) AS sessions FROM (
    SELECT CASE WHEN bool_or(event_type = 'booking') THEN 'browse_and_book'
                WHEN bool_or(event_type = 'search') THEN 'browse_and_leave'
                ELSE 'quick_exit' END AS flow
    FROM e WHERE session_id IS NOT NULL GROUP BY session_id)
GROUP BY flow
"""

SESSION_SUMMARY_SQL = "WITH " + PARSED_MESSAGES_CTE + """
SELECT session_id, min(user_id) AS user_id, min("timestamp") AS first_time, max("timestamp") AS last_time,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS duration_seconds,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'search') AS searches,
       count(*) FILTER (WHERE event_type = 'booking') AS bookings,
       CASE WHEN count(*) FILTER (WHERE event_type = 'booking') > 0 THEN 'browse_and_book'
            WHEN count(*) FILTER (WHERE event_type = 'search') > 0 THEN 'browse_and_leave'
            ELSE 'quick_exit' END AS flow
FROM e WHERE session_id IS NOT NULL GROUP BY session_id
"""

CART_ABANDONMENT_SQL = "WITH " + ORDERED_CTE + """,
per_session AS (
    SELECT session_id,
           arg_max(location, ("timestamp", "partition", "offset")) FILTER (WHERE event_type = 'add_to_cart' AND "timestamp" IS NOT NULL) AS location,
           coalesce(bool_or(event_type = 'add_to_cart' AND "timestamp" IS NOT NULL), false) AS carted,
           coalesce(bool_or(event_type = 'booking'), false) AS booked
    FROM e WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT location, count(*) AS carted_sessions, count(*) FILTER (WHERE NOT booked) AS abandoned_sessions,
       count(*) FILTER (WHERE NOT booked) / count(*) AS abandonment_rate
FROM per_session WHERE carted GROUP BY location
"""

# Funnel depth: at each ordered event, how far the session has got; step k is
# reached at an event of type k when step k-1 was reached at an earlier event.
FUNNEL_DEPTH_CTE = ORDERED_CTE + """,
r1 AS (SELECT *, max((event_type = 'page_view')::INT) OVER w AS d1 FROM ordered
       WINDOW w AS (PARTITION BY session_id ORDER BY "timestamp", "partition", "offset")),
p1 AS (SELECT *, coalesce(lag(d1) OVER w, 0) AS before1 FROM r1
       WINDOW w AS (PARTITION BY session_id ORDER BY "timestamp", "partition", "offset")),
r2 AS (SELECT *, max((event_type = 'search' AND before1 = 1)::INT) OVER w AS d2 FROM p1
       WINDOW w AS (PARTITION BY session_id ORDER BY "timestamp", "partition", "offset")),
p2 AS (SELECT *, coalesce(lag(d2) OVER w, 0) AS before2 FROM r2
       WINDOW w AS (PARTITION BY session_id ORDER BY "timestamp", "partition", "offset")),
r3 AS (SELECT *, max((event_type = 'add_to_cart' AND before2 = 1)::INT) OVER w AS d3 FROM p2
       WINDOW w AS (PARTITION BY session_id ORDER BY "timestamp", "partition", "offset")),
p3 AS (SELECT *, coalesce(lag(d3) OVER w, 0) AS before3 FROM r3
       WINDOW w AS (PARTITION BY session_id ORDER BY "timestamp", "partition", "offset")),
r4 AS (SELECT *, max((event_type = 'booking' AND before3 = 1)::INT) OVER w AS d4 FROM p3
       WINDOW w AS (PARTITION BY session_id ORDER BY "timestamp", "partition", "offset")),
depths AS (SELECT session_id, max(d1 + d2 + d3 + d4) AS depth FROM r4 GROUP BY session_id)
"""

FUNNEL_SQL = "WITH " + FUNNEL_DEPTH_CTE + """
SELECT CAST(d.depth AS INTEGER) AS depth, count(s.session_id) AS sessions
FROM range(0, 5) d(depth) LEFT JOIN depths s ON s.depth = d.depth
GROUP BY d.depth
"""

FUNNEL_BY_DESTINATION_SQL = "WITH " + FUNNEL_DEPTH_CTE + """,
firsts AS (
    SELECT session_id, arg_min(location, ("timestamp", "partition", "offset")) AS location
    FROM ordered WHERE event_type = 'search' AND location IS NOT NULL GROUP BY session_id
)
SELECT f.location, CAST(d.depth AS INTEGER) AS depth, count(*) AS sessions
FROM depths d LEFT JOIN firsts f USING (session_id)
GROUP BY 1, 2
"""

SESSION_CONTEXT_SQL = "WITH " + ORDERED_CTE + """,
segs AS (
    SELECT *,
           coalesce(sum((event_type IN ('booking', 'cancel_booking', 'logout'))::INT) OVER
               (PARTITION BY session_id ORDER BY "timestamp", "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
    FROM ordered
),
numbered AS (
    SELECT *, sum((event_type = 'search')::INT) OVER
               (PARTITION BY session_id, seg ORDER BY "timestamp", "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nsearch
    FROM segs
),
ctx AS (
    SELECT *,
           last(CASE WHEN event_type = 'search' THEN {'location': location, 'ci': check_in_date,
                 'co': check_out_date, 'ng': num_guests} END IGNORE NULLS) OVER
               (PARTITION BY session_id, seg ORDER BY "timestamp", "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
           last(CASE WHEN event_type = 'view_hotel_details' THEN {'hotel': hotel_id} END IGNORE NULLS) OVER
               (PARTITION BY session_id, seg, nsearch ORDER BY "timestamp", "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM numbered
)
SELECT "partition", "offset", session_id, "timestamp", event_type,
       s.location AS ctx_location, s.ci AS ctx_check_in_date, s.co AS ctx_check_out_date,
       s.ng AS ctx_num_guests, v.hotel AS ctx_hotel_id
FROM ctx
"""

CHANGELOG_SQL = "WITH " + ASSESSED_CTE + "SELECT * FROM changelog"

LATEST_STATS_SQL = "WITH " + ASSESSED_CTE + """
SELECT "time", destination_name, search_volume, bookings_volume, sales_volume FROM latest
"""

CURRENT_STATS_SQL = "WITH " + ASSESSED_CTE + """
SELECT batch_id, "time", destination_name, search_volume, bookings_volume, sales_volume FROM latest
"""

RANGE_STATS_SQL = "WITH " + ASSESSED_CTE + """
SELECT destination_name, CAST(sum(search_volume) AS BIGINT) AS search_volume,
       CAST(sum(bookings_volume) AS BIGINT) AS bookings_volume, CAST(sum(CAST(sales_volume AS DECIMAL(18,6))) AS DOUBLE) AS sales_volume
FROM latest
WHERE "time" BETWEEN TIMESTAMP '2026-03-05 00:00:00' AND TIMESTAMP '2026-03-05 23:59:59'
GROUP BY destination_name
"""

LATE_ROWS_SQL = "WITH " + ASSESSED_CTE + """
SELECT "partition", "offset", batch_id, "timestamp", "time", location, event_type, watermark
FROM assessed WHERE NOT accepted
"""

TRIGGER_PROGRESS_SQL = "WITH " + ASSESSED_CTE + """
SELECT m.batch_id, m.messages, m.counted,
       coalesce(j.dropped, 0) AS dropped, coalesce(j.updated_keys, 0) AS updated_keys, m.watermark
FROM marks m LEFT JOIN (
    SELECT batch_id, count(*) FILTER (WHERE NOT accepted) AS dropped,
           count(DISTINCT CASE WHEN accepted THEN ("time", location) END) AS updated_keys
    FROM assessed GROUP BY batch_id) j USING (batch_id)
"""

ARCHIVE_SQL = "WITH " + PARSED_MESSAGES_CTE + (
    "SELECT " + EVENT_COLUMNS + ', CAST("timestamp" AS DATE) AS archive_date FROM e'
)

ARCHIVE_RANGE_SQL = "WITH " + PARSED_MESSAGES_CTE + "SELECT " + EVENT_COLUMNS + " FROM e WHERE " + RANGE

STREAM_COUNT_SQL = "WITH " + PARSED_MESSAGES_CTE + """
SELECT count(*) AS messages, count(*) FILTER (WHERE usable) AS parsed FROM parsed
"""

PARTITION_TOTALS_SQL = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages
FROM wire_messages GROUP BY "partition"
"""

FLAT_EVENTS_SQL = "WITH " + FLAT_CTE + "SELECT " + EVENT_COLUMNS + " FROM flat"

FLAT_BLANKS_SQL = "WITH " + FLAT_CTE + """
SELECT nullif(user_id, '') AS user_id, nullif(session_id, '') AS session_id, "timestamp",
       nullif(event_type, '') AS event_type, nullif(booking_id, '') AS booking_id,
       nullif(check_in_date, '') AS check_in_date, nullif(check_out_date, '') AS check_out_date,
       nullif(hotel_id, '') AS hotel_id, nullif(item_id, '') AS item_id, nullif(location, '') AS location,
       nullif(num_guests, '') AS num_guests, nullif(page_url, '') AS page_url,
       nullif(payment_method, '') AS payment_method, nullif(price, '') AS price,
       nullif(room_type, '') AS room_type, nullif(total_price, '') AS total_price
FROM flat
"""

EARLIEST_TIME_SQL = "WITH " + FLAT_CTE + 'SELECT min("timestamp") AS t1 FROM flat'

REBASED_SQL = "WITH " + FLAT_CTE + 'SELECT user_id, session_id, event_type, "timestamp", adjusted_timestamp FROM rebased'

TICKS_SQL = "WITH " + FLAT_CTE + """
SELECT user_id, session_id, event_type, adjusted_timestamp,
       CAST(ceil((epoch_us(adjusted_timestamp) - epoch_us(TIMESTAMP '2026-06-01 00:00:00')) / 5000000.0) AS BIGINT) AS tick
FROM rebased
"""

DUE_SQL = "WITH " + FLAT_CTE + """
SELECT CASE WHEN adjusted_timestamp IS NULL THEN 'unscheduled'
            WHEN adjusted_timestamp <= TIMESTAMP '2026-06-02 00:00:00' THEN 'due'
            ELSE 'pending' END AS status, count(*) AS rows
FROM rebased GROUP BY 1
"""

WIRE_ROUNDTRIP_SQL = "WITH " + FLAT_CTE + r"""
SELECT nullif(user_id, '') AS user_id, nullif(session_id, '') AS session_id, adjusted_timestamp AS "timestamp",
       nullif(event_type, '') AS event_type, nullif(booking_id, '') AS booking_id,
       nullif(check_in_date, '') AS check_in_date, nullif(check_out_date, '') AS check_out_date,
       nullif(hotel_id, '') AS hotel_id, nullif(item_id, '') AS item_id, nullif(location, '') AS location,
       CASE WHEN regexp_full_match(num_guests, '\s*[+-]?\d+\s*') THEN try_cast(num_guests AS INTEGER) END AS num_guests,
       nullif(page_url, '') AS page_url, nullif(payment_method, '') AS payment_method,
       CASE WHEN regexp_full_match(price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(price AS DOUBLE) END AS price,
       nullif(room_type, '') AS room_type,
       CASE WHEN regexp_full_match(total_price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(total_price AS DOUBLE) END AS total_price
FROM rebased
"""

ISO_ADJUSTED = """CASE WHEN adjusted_timestamp IS NULL THEN NULL
     WHEN epoch_us(adjusted_timestamp) % 1000000 = 0 THEN strftime(adjusted_timestamp, '%Y-%m-%dT%H:%M:%S')
     ELSE strftime(adjusted_timestamp, '%Y-%m-%dT%H:%M:%S.%f') END"""

ENCODED_BODY = """json_object('user_id', nullif(user_id, ''), 'session_id', nullif(session_id, ''),
    'event_type', nullif(event_type, ''), 'booking_id', nullif(booking_id, ''),
    'check_in_date', nullif(check_in_date, ''), 'check_out_date', nullif(check_out_date, ''),
    'hotel_id', nullif(hotel_id, ''), 'item_id', nullif(item_id, ''), 'location', nullif(location, ''),
    'num_guests', nullif(num_guests, ''), 'page_url', nullif(page_url, ''),
    'payment_method', nullif(payment_method, ''), 'price', nullif(price, ''),
    'room_type', nullif(room_type, ''), 'total_price', nullif(total_price, ''),
    'adjusted_timestamp', """ + ISO_ADJUSTED + """, 'timestamp', """ + ISO_ADJUSTED + """)::VARCHAR"""

ENCODED_SQL = "WITH " + FLAT_CTE + "SELECT " + ENCODED_BODY + " AS value FROM rebased"

REPLAY_SQL = "WITH " + FLAT_CTE + """
SELECT CAST(ceil((epoch_us(adjusted_timestamp) - epoch_us(TIMESTAMP '2026-06-01 00:00:00')) / 5000000.0) AS BIGINT) AS tick,
       """ + ENCODED_BODY + """ AS value
FROM rebased WHERE adjusted_timestamp IS NOT NULL
"""

JSONL_LINES_SQL = """
SELECT json_object('user_id', user_id, 'session_id', session_id, 'timestamp', "timestamp",
                   'event_type', event_type, 'event_details', to_json(event_details))::VARCHAR AS line
FROM clickstream_nested
"""

TIME_ORDER_SQL = "WITH " + FLAT_CTE + """
SELECT row_number() OVER (ORDER BY "timestamp" NULLS LAST, session_id, event_type, user_id, booking_id,
           check_in_date, check_out_date, hotel_id, item_id, location, num_guests, page_url,
           payment_method, price, room_type, total_price) AS seq, """ + EVENT_COLUMNS + """
FROM flat
"""

FIRST_TEN_SQL = "SELECT * FROM (" + TIME_ORDER_SQL + ") WHERE seq <= 10"

FLAT_TEXT_SQL = "SELECT " + EVENT_COLUMNS + " FROM clickstream_flat"

DETAIL_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY key) AS INTEGER) AS position, key
FROM (SELECT DISTINCT unnest(map_keys(event_details)) AS key FROM clickstream_nested)
"""

FLATTENED_SQL = """
SELECT user_id, session_id, "timestamp", event_type,
       event_details['booking_id'] AS booking_id, event_details['check_in_date'] AS check_in_date,
       event_details['check_out_date'] AS check_out_date, event_details['hotel_id'] AS hotel_id,
       event_details['item_id'] AS item_id, event_details['location'] AS location,
       event_details['num_guests'] AS num_guests, event_details['page_url'] AS page_url,
       event_details['payment_method'] AS payment_method, event_details['price'] AS price,
       event_details['room_type'] AS room_type, event_details['total_price'] AS total_price
FROM clickstream_nested
"""

EXPORTED_CSV_SQL = """
SELECT coalesce(user_id, '') AS user_id, coalesce(session_id, '') AS session_id,
       coalesce("timestamp", '') AS "timestamp", coalesce(event_type, '') AS event_type,
       coalesce(event_details['booking_id'], '') AS booking_id, coalesce(event_details['check_in_date'], '') AS check_in_date,
       coalesce(event_details['check_out_date'], '') AS check_out_date, coalesce(event_details['hotel_id'], '') AS hotel_id,
       coalesce(event_details['item_id'], '') AS item_id, coalesce(event_details['location'], '') AS location,
       coalesce(event_details['num_guests'], '') AS num_guests, coalesce(event_details['page_url'], '') AS page_url,
       coalesce(event_details['payment_method'], '') AS payment_method, coalesce(event_details['price'], '') AS price,
       coalesce(event_details['room_type'], '') AS room_type, coalesce(event_details['total_price'], '') AS total_price
FROM clickstream_nested
"""

NESTED_SQL = 'SELECT user_id, session_id, "timestamp", event_type, event_details FROM clickstream_nested'

HOT_SESSION_CONTEXT_SQL = SESSION_CONTEXT_SQL.replace("wire_messages", "hot_session_messages")

HOTELS_TOGETHER_SQL = "WITH " + PARSED_MESSAGES_CTE + """,
views AS (
    SELECT DISTINCT session_id, hotel_id FROM e
    WHERE event_type = 'view_hotel_details' AND session_id IS NOT NULL AND hotel_id IS NOT NULL
),
pairs AS (
    SELECT a.hotel_id, b.hotel_id AS other_hotel_id, count(*) AS sessions
    FROM views a JOIN views b ON a.session_id = b.session_id AND a.hotel_id <> b.hotel_id
    GROUP BY 1, 2
)
SELECT hotel_id, CAST(row_number() OVER k AS INTEGER) AS rank, other_hotel_id, sessions
FROM pairs
WINDOW k AS (PARTITION BY hotel_id ORDER BY sessions DESC, other_hotel_id)
QUALIFY row_number() OVER k <= 10
"""

STAY_DATE = r"""CASE WHEN regexp_full_match({0}, '\d{{4}}-\d{{2}}-\d{{2}}([T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,6}})?)?)?')
    THEN CAST(try_cast({0} AS TIMESTAMP) AS DATE) END"""

BOOKED_NIGHTS_SQL = "WITH " + PARSED_MESSAGES_CTE + f""",
stays AS (
    SELECT location, {STAY_DATE.format("check_in_date")} AS first, {STAY_DATE.format("check_out_date")} AS last
    FROM e WHERE event_type = 'booking' AND location IS NOT NULL
),
nights AS (SELECT location, first, CAST(unnest(range(first, last, INTERVAL 1 DAY)) AS DATE) AS night FROM stays WHERE first < last)
SELECT location, night, count(*) AS bookings, count(*) FILTER (WHERE night = first) AS arrivals
FROM nights GROUP BY location, night
"""

# The parameters of each page URL are listed one by one; the first non-empty utm_campaign counts.
CAMPAIGNS_SQL = "WITH " + PARSED_MESSAGES_CTE + """,
named AS (
    SELECT *, list_filter(string_split(split_part(substr(page_url, strpos(page_url, '?') + 1), '#', 1), '&'),
                          lambda p: starts_with(p, 'utm_campaign=') AND length(p) > 13)[1] AS parameter
    FROM e WHERE session_id IS NOT NULL
),
per_session AS (
    SELECT session_id,
           arg_min(substr(parameter, 14), ("timestamp" IS NULL, coalesce("timestamp", TIMESTAMP '1970-01-01'), "partition", "offset"))
               FILTER (WHERE contains(page_url, '?') AND parameter IS NOT NULL) AS campaign,
           coalesce(bool_or(event_type = 'booking'), false) AS booked,
           sum(CASE WHEN event_type = 'booking' THEN CAST(total_price AS DECIMAL(18,6)) END) AS sales
    FROM named GROUP BY session_id
)
SELECT campaign, count(*) AS sessions, count(*) FILTER (WHERE booked) AS booked_sessions,
       coalesce(CAST(sum(sales) AS DOUBLE), 0.0) AS sales
FROM per_session GROUP BY campaign
"""

# Totals of rows in time and of late ones, per window and destination.
STATS_WITH_LATE_SQL = "WITH " + ASSESSED_CTE + """
SELECT "time", location AS destination_name,
       count(*) FILTER (WHERE accepted AND event_type = 'search') AS search_volume,
       count(*) FILTER (WHERE accepted AND event_type = 'booking') AS bookings_volume,
       coalesce(CAST(sum(CAST(total_price AS DECIMAL(18,6))) FILTER (WHERE accepted AND event_type = 'booking') AS DOUBLE), 0.0) AS sales_volume,
       count(*) FILTER (WHERE NOT accepted AND event_type = 'search') AS late_searches,
       count(*) FILTER (WHERE NOT accepted AND event_type = 'booking') AS late_bookings,
       coalesce(CAST(sum(CAST(total_price AS DECIMAL(18,6))) FILTER (WHERE NOT accepted AND event_type = 'booking') AS DOUBLE), 0.0) AS late_sales
FROM assessed GROUP BY "time", location
"""

# The three reports for each range from 09:30 on a day to 17:45 on the same or a later day.
MANY_RANGES_SQL = "WITH " + PARSED_MESSAGES_CTE + f""",
days AS (SELECT TIMESTAMP '2026-03-02' + to_days(CAST(d AS INTEGER)) AS day FROM range(10) r(d)),
ranges AS (
    SELECT a.day + INTERVAL '9 hours 30 minutes' AS range_start, b.day + INTERVAL '17 hours 45 minutes' AS range_end
    FROM days a JOIN days b ON a.day <= b.day
),
found AS (
    SELECT range_start, range_end, event_type, location, {STAY_DAYS} AS stay
    FROM e JOIN ranges ON e."timestamp" BETWEEN range_start AND range_end
    WHERE location IS NOT NULL AND event_type IN ('search', 'booking')
),
tops AS (
    SELECT range_start, range_end, CASE event_type WHEN 'search' THEN 'top_search' ELSE 'top_booking' END AS report,
           location, CAST(count(*) AS DOUBLE) AS value
    FROM found GROUP BY range_start, range_end, event_type, location
    QUALIFY row_number() OVER (PARTITION BY range_start, range_end, event_type ORDER BY count(*) DESC, location) = 1
)
SELECT * FROM tops UNION ALL
SELECT range_start, range_end, 'average_stay', location, sum(stay) / count(*)
FROM found WHERE event_type = 'booking' AND stay >= 0 GROUP BY range_start, range_end, location
"""

CORRECTED_STATS_SQL = "WITH " + ASSESSED_CTE + ", whole AS (" + DESTINATION_WINDOW_STATS_SQL.replace(
    "WITH " + COUNTED_CTE, ""
).replace("FROM counted", "FROM (SELECT * FROM assessed)") + """)
SELECT w.*, l.search_volume AS old_search_volume, l.bookings_volume AS old_bookings_volume, l.sales_volume AS old_sales_volume
FROM whole w LEFT JOIN latest l USING ("time", destination_name)
WHERE (w.search_volume, w.bookings_volume, w.sales_volume)
    IS DISTINCT FROM (l.search_volume, l.bookings_volume, l.sales_volume)
"""

DOCUMENT_STORE_SQL = "SELECT 'raw_events' AS collection, * EXCLUDE (archive_date) FROM (" + ARCHIVE_SQL + """)
UNION ALL BY NAME SELECT 'city_stats' AS collection, * FROM (""" + DESTINATION_WINDOW_STATS_SQL + ")"

REPLAYED_STATS_SQL = "WITH " + FLAT_CTE + r"""
SELECT time_bucket(INTERVAL 50 MINUTE, adjusted_timestamp, TIMESTAMP '1970-01-01') AS "time", location AS destination_name,
       count(*) FILTER (WHERE event_type IN ('search', 'search_hotels')) AS search_volume,
       count(*) FILTER (WHERE event_type IN ('booking', 'complete_booking')) AS bookings_volume,
       coalesce(CAST(sum(CASE WHEN event_type IN ('booking', 'complete_booking') THEN try_cast(total_price AS DECIMAL(18,6)) END) AS DOUBLE), 0.0) AS sales_volume
FROM rebased
WHERE adjusted_timestamp IS NOT NULL AND location <> '' AND event_type IN ('search', 'search_hotels', 'booking', 'complete_booking')
GROUP BY 1, 2
"""

# Job name -> statement of its result.
# Details of each booking from the message sent first; cancellations by booking id.
BOOKING_LEDGER_SQL = "WITH " + PARSED_MESSAGES_CTE + """,
first_sent AS (
    SELECT * FROM parsed WHERE event_type = 'complete_booking' AND booking_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY sent_at, "partition", "offset") = 1
),
cancelled AS (
    SELECT booking_id, min("timestamp") AS cancelled_at FROM parsed
    WHERE event_type = 'cancel_booking' AND booking_id IS NOT NULL GROUP BY booking_id
)
SELECT coalesce(b.booking_id, c.booking_id) AS booking_id,
       CASE WHEN b.booking_id IS NULL THEN 'unmatched' WHEN c.booking_id IS NULL THEN 'booked' ELSE 'cancelled' END AS status,
       user_id, hotel_id, location, check_in_date, check_out_date, total_price, "timestamp" AS booked_at, cancelled_at
FROM first_sent b FULL JOIN cancelled c ON b.booking_id = c.booking_id
"""

SPELLINGS_SQL = "WITH " + PARSED_MESSAGES_CTE + """,
spelt AS (SELECT location, trim(location, ' ') AS name, count(*) AS events FROM e WHERE location IS NOT NULL GROUP BY ALL),
names AS (
    SELECT name, lower(name) AS same FROM spelt GROUP BY name
    QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY sum(events) DESC, name) = 1
)
SELECT location, names.name AS destination, events FROM spelt JOIN names ON lower(spelt.name) = names.same
"""

RETENTION_SQL = "WITH " + PARSED_MESSAGES_CTE + """,
active AS (SELECT DISTINCT user_id, CAST("timestamp" AS DATE) AS day FROM e WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
users AS (SELECT user_id, min(day) AS first_day FROM active GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS new_users FROM users GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS users, new_users, count(*) / new_users AS share
FROM active JOIN users USING (user_id) JOIN sizes USING (first_day) GROUP BY first_day, day, new_users
"""

# Events of the ten users, and broken messages whose text has one of their names in it.
ERASED_SQL = "WITH " + OUTCOME_CTE + """,
flagged AS (
    SELECT 'archive' AS store, CAST("timestamp" AS DATE) AS archive_date,
           coalesce(regexp_full_match(user_id, 'user_000000(0[1-9]|10)'), false) AS gone FROM parsed
    UNION ALL
    SELECT 'quarantine', NULL, coalesce(regexp_matches(hex(value), '757365725F303030303030(303[1-9]|3130)'), false)
    FROM outcomes WHERE outcome <> 'ok'
)
SELECT store, archive_date, count(*) FILTER (WHERE gone) AS removed, count(*) FILTER (WHERE NOT gone) AS remaining
FROM flagged GROUP BY store, archive_date
"""

ORACLES: dict[str, str] = {
    "parse_messages": PARSED_MESSAGES_SQL,
    "normalize_event_types": EVENTS_PER_TYPE_SQL,
    "batch_destination_stats": DESTINATION_WINDOW_STATS_SQL,
    "stream_destination_stats": DESTINATION_WINDOW_STATS_SQL,
    "stream_current_stats": STREAM_CURRENT_STATS_SQL,
    "destination_counts": BOOKINGS_PER_DESTINATION_SQL,
    "top_destinations": TOP_SEARCH_DESTINATIONS_SQL,
    "report_top_booking_city": TOP_BOOKING_CITY_SQL,
    "report_top_search_city": TOP_SEARCH_CITY_SQL,
    "stay_days": BOOKING_STAY_DAYS_SQL,
    "report_average_stay": AVERAGE_STAY_SQL,
    "stay_length_distribution": STAY_LENGTHS_SQL,
    "booking_lead_time": LEAD_TIME_SQL,
    "destination_sales_rank": SALES_RANK_SQL,
    "search_to_booking_conversion": CONVERSION_SQL,
    "window_top_destination": WINDOW_LEADER_SQL,
    "daily_destination_summary": DAILY_DESTINATION_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "room_type_prices": ROOM_PRICES_SQL,
    "hotel_view_counts": HOTEL_VIEWS_SQL,
    "payment_method_mix": PAYMENT_MIX_SQL,
    "arrival_lag_summary": ARRIVAL_LAG_SQL,
    "dedup_messages": FIRST_SENT_COPY_SQL,
    "duplicate_messages": REPEATED_PAYLOADS_SQL,
    "message_count": MESSAGE_TOTALS_SQL,
    "validate_messages": OUTCOME_COUNTS_SQL,
    "quarantine_messages": QUARANTINED_SQL,
    "session_flows": SESSION_FLOWS_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "cart_abandonment": CART_ABANDONMENT_SQL,
    "funnel": FUNNEL_SQL,
    "funnel_by_destination": FUNNEL_BY_DESTINATION_SQL,
    "session_context": SESSION_CONTEXT_SQL,
    "stats_changelog": CHANGELOG_SQL,
    "latest_stats": LATEST_STATS_SQL,
    "upsert_current_stats": CURRENT_STATS_SQL,
    "stats_for_range": RANGE_STATS_SQL,
    "late_dropped_events": LATE_ROWS_SQL,
    "watermark_progress": TRIGGER_PROGRESS_SQL,
    "stream_raw_archive": ARCHIVE_SQL,
    "archive_scan_by_range": ARCHIVE_RANGE_SQL,
    "stream_message_count": STREAM_COUNT_SQL,
    "message_backfill": PARTITION_TOTALS_SQL,
    "session_context_hot_session": HOT_SESSION_CONTEXT_SQL,
    "hotels_viewed_together": HOTELS_TOGETHER_SQL,
    "booked_nights_calendar": BOOKED_NIGHTS_SQL,
    "campaign_conversion": CAMPAIGNS_SQL,
    "booking_ledger": BOOKING_LEDGER_SQL,
    "destination_spellings": SPELLINGS_SQL,
    "user_retention": RETENTION_SQL,
    "erase_users": ERASED_SQL,
    "correct_late_stats": CORRECTED_STATS_SQL,
    "stream_stats_with_late": STATS_WITH_LATE_SQL,
    "reports_for_many_ranges": MANY_RANGES_SQL,
    "stream_to_document_store": DOCUMENT_STORE_SQL,
    "replay_to_stats": REPLAYED_STATS_SQL,
    "blanks_to_null": FLAT_BLANKS_SQL,
    "earliest_event_time": EARLIEST_TIME_SQL,
    "rebase_time": REBASED_SQL,
    "replay_ticks": TICKS_SQL,
    "split_due": DUE_SQL,
    "wire_roundtrip": WIRE_ROUNDTRIP_SQL,
    "encode_events": ENCODED_SQL,
    "replay_publish": REPLAY_SQL,
    "export_events_jsonl": JSONL_LINES_SQL,
    "in_time_order": TIME_ORDER_SQL,
    "first_events": FIRST_TEN_SQL,
    "csv_roundtrip": FLAT_TEXT_SQL,
    "detail_keys": DETAIL_KEYS_SQL,
    "flatten_details": FLATTENED_SQL,
    "export_events_csv": EXPORTED_CSV_SQL,
    "jsonl_roundtrip": NESTED_SQL,
}
