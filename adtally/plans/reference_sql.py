"""Reference SQL of the batch jobs, for DuckDB over the same tables.

Each constant states, in plain SQL over views named after the tables, what
the job of the same (lower-case) name returns.  The tests run both and
compare.  They are a second statement of the rules, not how the jobs run.
"""

from __future__ import annotations


def _local(t: str = "time") -> str:
    return f"timezone('Asia/Shanghai', timezone('UTC', epoch_ms({t})))"


def _date(t: str = "time") -> str:
    return f"strftime({_local(t)}, '%Y-%m-%d')"


def _hour(t: str = "time") -> str:
    return f"CAST(hour({_local(t)}) AS INTEGER)"


def _narrow(c: str) -> str:
    low = f"(CAST({c} AS BIGINT) & 4294967295)"
    return f"CAST(CASE WHEN {low} >= 2147483648 THEN {low} - 4294967296 ELSE {low} END AS INTEGER)"


def _b(cond: str) -> str:
    return f"CAST(CASE WHEN {cond} THEN 1 ELSE 0 END AS BIGINT)"


def _sum(cols) -> str:
    return ", ".join(f"CAST(SUM({c}) AS BIGINT) AS {c}" for c in cols)


_MEDIA_ROWS = f"""
SELECT {_narrow('request.mediaid')} AS media_id, {_narrow('request.adspaceid')} AS adspace_id,
       {_date()} AS date, {_hour()} AS hour,
       CAST(1 AS BIGINT) AS reqs, {_b('status = 200')} AS bids, {_b('status IN (400, 500)')} AS errs
FROM media_bids
WHERE time IS NOT NULL AND status IS NOT NULL AND request.mediaid IS NOT NULL AND request.adspaceid IS NOT NULL
"""

_DSP_ROWS = f"""
SELECT {_narrow('policyid')} AS policy_id, {_narrow('dspid')} AS dsp_id, {_date()} AS date, {_hour()} AS hour,
       CAST(1 AS BIGINT) AS reqs, {_b('status = 200')} AS bids, {_b('status = 200 AND winner > 0')} AS wins,
       {_b('status = 408')} AS timeouts, {_b('status IN (400, 500)')} AS errs
FROM dsp_bids
WHERE time IS NOT NULL AND policyid IS NOT NULL AND dspid IS NOT NULL AND status IS NOT NULL AND winner IS NOT NULL
"""


def _tracker_rows(table: str, click: bool, narrow: bool = True) -> str:
    k = 1000 if click else 1
    ids = (
        [_narrow(c) for c in ("mediaid", "adspaceid", "policyid", "dspid")]
        if narrow
        else ["mediaid", "adspaceid", "policyid", "dspid"]
    )
    count, valid, zero = _b("invalid >= 0"), _b("invalid = 0"), "CAST(0 AS BIGINT)"
    return f"""
SELECT {ids[0]} AS media_id, {ids[1]} AS adspace_id, {ids[2]} AS policy_id, {ids[3]} AS dsp_id,
       {_date()} AS date, {_hour()} AS hour,
       {zero if click else count} AS imps, {count if click else zero} AS clks,
       {zero if click else valid} AS vimps, {valid if click else zero} AS vclks,
       CASE WHEN invalid = 0 THEN CAST(income AS BIGINT) * {k} ELSE 0 END AS income,
       CASE WHEN invalid = 0 THEN CAST(cost AS BIGINT) * {k} ELSE 0 END AS cost
FROM {table}
WHERE time IS NOT NULL AND mediaid IS NOT NULL AND adspaceid IS NOT NULL AND policyid IS NOT NULL
  AND dspid IS NOT NULL AND invalid IS NOT NULL AND income IS NOT NULL AND cost IS NOT NULL
"""


_IMP_ROWS = _tracker_rows("impression_tracks", False)
_CLK_ROWS = _tracker_rows("click_tracks", True)
_TRACKER_ROWS = f"({_IMP_ROWS} UNION ALL {_CLK_ROWS})"
_TM = ["imps", "clks", "vimps", "vclks", "income", "cost"]
_TK = "media_id, adspace_id, policy_id, dsp_id"

MEDIA_BID_ROWS = _MEDIA_ROWS
DSP_BID_ROWS = _DSP_ROWS
IMPRESSION_ROWS = _IMP_ROWS
CLICK_ROWS = _CLK_ROWS

MEDIA_HOURLY = f"""
SELECT media_id, adspace_id, date, hour, {_sum(['reqs', 'bids', 'errs'])}
FROM ({_MEDIA_ROWS}) GROUP BY media_id, adspace_id, date, hour
"""

MEDIA_HOURLY_WIDE_IDS = MEDIA_HOURLY.replace(
    _narrow("request.mediaid"), "request.mediaid"
).replace(_narrow("request.adspaceid"), "request.adspaceid")

MEDIA_DAILY = f"""
SELECT media_id, adspace_id, date, {_sum(['reqs', 'bids', 'errs'])}
FROM ({_MEDIA_ROWS}) GROUP BY media_id, adspace_id, date
"""

DSP_HOURLY = f"""
SELECT policy_id, dsp_id, date, hour, {_sum(['reqs', 'bids', 'wins', 'timeouts', 'errs'])}
FROM ({_DSP_ROWS}) GROUP BY policy_id, dsp_id, date, hour
"""

IMPRESSION_HOURLY = f"""
SELECT {_TK}, date, hour, {_sum(_TM)} FROM ({_IMP_ROWS}) GROUP BY {_TK}, date, hour
"""

CLICK_HOURLY = f"""
SELECT {_TK}, date, hour, {_sum(_TM)} FROM ({_CLK_ROWS}) GROUP BY {_TK}, date, hour
"""

TRACKER_HOURLY = f"""
SELECT {_TK}, date, hour, {_sum(_TM)} FROM {_TRACKER_ROWS} GROUP BY {_TK}, date, hour
"""

TRACKER_HOURLY_WIDE_IDS = f"""
SELECT {_TK}, date, hour, {_sum(_TM)}
FROM ({_tracker_rows('impression_tracks', False, False)} UNION ALL {_tracker_rows('click_tracks', True, False)})
GROUP BY {_TK}, date, hour
"""

TRACKER_DAILY = f"""
SELECT {_TK}, date, {_sum(_TM)} FROM {_TRACKER_ROWS} GROUP BY {_TK}, date
"""

EVENT_LOCAL_HOUR = f"""
SELECT impid, time, {_date()} AS date, {_hour()} AS hour FROM media_bids WHERE time IS NOT NULL
"""

MEDIA_HOURLY_BY_TEST_FLAG = f"""
SELECT media_id, adspace_id, test, date, hour, {_sum(['reqs', 'bids', 'errs'])}
FROM ({_MEDIA_ROWS.replace('AS adspace_id,', 'AS adspace_id, request.test AS test,', 1)}
      AND request.test IS NOT NULL)
GROUP BY media_id, adspace_id, test, date, hour
"""

MEDIA_HOURLY_DEDUPLICATED = f"""
WITH usable AS (
  SELECT * FROM media_bids
  WHERE time IS NOT NULL AND status IS NOT NULL AND request.mediaid IS NOT NULL AND request.adspaceid IS NOT NULL
), kept AS (
  SELECT * FROM usable WHERE impid IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY impid
      ORDER BY recv_time, time, status, request.adspaceid, request.mediaid) AS rn
    FROM usable WHERE impid IS NOT NULL) WHERE rn = 1
)
SELECT {_narrow('request.mediaid')} AS media_id, {_narrow('request.adspaceid')} AS adspace_id,
       {_date()} AS date, {_hour()} AS hour,
       CAST(COUNT(*) AS BIGINT) AS reqs, CAST(SUM(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
       CAST(SUM(CASE WHEN status IN (400, 500) THEN 1 ELSE 0 END) AS BIGINT) AS errs
FROM kept GROUP BY ALL
"""



def _first_delivered(table: str, reads: list[str], event: list[str], order: list[str]) -> str:
    usable = " AND ".join(f"{c} IS NOT NULL" for c in reads)
    return f"""(SELECT * FROM {table} WHERE {usable}
      QUALIFY {event[0]} IS NULL OR row_number() OVER (PARTITION BY {', '.join(event)} ORDER BY {', '.join(order)}) = 1)"""


_TRACKER_READS = ["time", "mediaid", "adspaceid", "policyid", "dspid", "invalid", "income", "cost"]
_IMP_ONCE, _CLK_ONCE = (
    _first_delivered(table, _TRACKER_READS, ["impid"], ["recv_time", *_TRACKER_READS]) for table in ("impression_tracks", "click_tracks")
)

TRACKER_HOURLY_DEDUPLICATED = f"""
SELECT {_TK}, date, hour, {_sum(_TM)}
FROM ({_tracker_rows(_IMP_ONCE, False)} UNION ALL {_tracker_rows(_CLK_ONCE, True)})
GROUP BY {_TK}, date, hour
"""

_CALLS_ONCE = _first_delivered(
    "dsp_bids", ["time", "policyid", "dspid", "status", "winner"], ["request.impid", "dspid"],
    ["recv_time", "time", "policyid", "status", "winner"],
)

DSP_HOURLY_DEDUPLICATED = DSP_HOURLY.replace("FROM dsp_bids", f"FROM {_CALLS_ONCE}")

MEDIA_FILL_RATE_DAILY = f"""
SELECT media_id, adspace_id, date, {_sum(['reqs', 'bids'])},
       CASE WHEN SUM(reqs) = 0 THEN NULL ELSE CAST(SUM(bids) AS DOUBLE) / SUM(reqs) END AS fill_rate
FROM ({_MEDIA_ROWS}) GROUP BY media_id, adspace_id, date
"""

DSP_WIN_RATE_HOURLY = f"""
SELECT dsp_id, date, hour, {_sum(['reqs', 'bids', 'wins'])},
       CASE WHEN SUM(bids) = 0 THEN NULL ELSE CAST(SUM(wins) AS DOUBLE) / SUM(bids) END AS win_rate
FROM ({_DSP_ROWS}) GROUP BY dsp_id, date, hour
"""

DSP_TIMEOUT_RATE_DAILY = f"""
SELECT dsp_id, date, {_sum(['reqs', 'timeouts', 'errs'])},
       CASE WHEN SUM(reqs) = 0 THEN NULL ELSE CAST(SUM(timeouts) AS DOUBLE) / SUM(reqs) END AS timeout_rate,
       CASE WHEN SUM(reqs) = 0 THEN NULL ELSE CAST(SUM(errs) AS DOUBLE) / SUM(reqs) END AS error_rate
FROM ({_DSP_ROWS}) GROUP BY dsp_id, date
"""

DSP_LATENCY_HOURLY = f"""
SELECT {_narrow('dspid')} AS dsp_id, {_date()} AS date, {_hour()} AS hour,
       CAST(COUNT(*) AS BIGINT) AS calls, AVG(CAST(executetime AS DOUBLE)) AS avg_ms,
       CAST(MAX(executetime) AS INTEGER) AS max_ms,
       CAST(SUM(CASE WHEN status = 408 THEN 1 ELSE 0 END) AS BIGINT) AS timeouts
FROM dsp_bids WHERE time IS NOT NULL AND dspid IS NOT NULL AND executetime IS NOT NULL
GROUP BY ALL
"""

TRACKER_CTR_DAILY = f"""
SELECT adspace_id, date, {_sum(['vimps', 'vclks'])},
       CASE WHEN SUM(vimps) = 0 THEN NULL ELSE CAST(SUM(vclks) AS DOUBLE) / SUM(vimps) END AS ctr
FROM {_TRACKER_ROWS} GROUP BY adspace_id, date
"""

MEDIA_MARGIN_DAILY = f"""
SELECT media_id, date, {_sum(['income', 'cost'])}, CAST(SUM(income) - SUM(cost) AS BIGINT) AS margin
FROM {_TRACKER_ROWS} GROUP BY media_id, date
"""

TOP_ADSPACES_BY_INCOME = f"""
SELECT date, CAST(rank AS INTEGER) AS rank, adspace_id, income FROM (
  SELECT date, adspace_id, income,
         row_number() OVER (PARTITION BY date ORDER BY income DESC, adspace_id ASC) AS rank
  FROM (SELECT adspace_id, date, CAST(SUM(income) AS BIGINT) AS income FROM {_TRACKER_ROWS}
        GROUP BY adspace_id, date))
WHERE rank <= 10
"""

INVALID_TRAFFIC_SHARE = f"""
SELECT adspace_id, date, imps, invalid_imps,
       CASE WHEN imps = 0 THEN NULL ELSE CAST(invalid_imps AS DOUBLE) / imps END AS share
FROM (SELECT {_narrow('adspaceid')} AS adspace_id, {_date()} AS date,
             CAST(SUM(CASE WHEN invalid >= 0 THEN 1 ELSE 0 END) AS BIGINT) AS imps,
             CAST(SUM(CASE WHEN invalid > 0 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_imps
      FROM impression_tracks WHERE time IS NOT NULL AND adspaceid IS NOT NULL AND invalid IS NOT NULL
      GROUP BY ALL)
"""

POLICY_DAILY_FUNNEL = f"""
SELECT policy_id, dsp_id, date, {_sum(['reqs', 'bids', 'wins', 'vimps', 'vclks', 'income'])}
FROM (
  SELECT policy_id, dsp_id, date, reqs, bids, wins, 0 AS vimps, 0 AS vclks, 0 AS income FROM ({_DSP_ROWS})
  UNION ALL
  SELECT policy_id, dsp_id, date, 0, 0, 0, vimps, vclks, income FROM {_TRACKER_ROWS})
GROUP BY policy_id, dsp_id, date
"""

WIN_NOTICE_RECONCILE = f"""
SELECT dsp_id, date, hour, CAST(SUM(wins) AS BIGINT) AS wins, CAST(SUM(notices) AS BIGINT) AS notices,
       CAST(SUM(notices) - SUM(wins) AS BIGINT) AS diff
FROM (
  SELECT dsp_id, date, hour, wins, 0 AS notices FROM ({_DSP_ROWS})
  UNION ALL
  SELECT {_narrow('dspid')}, {_date()}, {_hour()}, 0, 1 FROM win_notices WHERE time IS NOT NULL AND dspid IS NOT NULL)
GROUP BY dsp_id, date, hour
"""

AUCTION_JOURNEYS = f"""
SELECT impid, {_sum(['requests', 'calls', 'wins', 'notices', 'vimps', 'vclks', 'income', 'cost'])}
FROM (
  SELECT impid, 1 AS requests, 0 AS calls, 0 AS wins, 0 AS notices, 0 AS vimps, 0 AS vclks, 0 AS income, 0 AS cost FROM media_bids
  UNION ALL
  SELECT request.impid, 0, 1, {_b('status = 200 AND winner > 0')}, 0, 0, 0, 0, 0 FROM dsp_bids
  UNION ALL
  SELECT impid, 0, 0, 0, 1, 0, 0, 0, 0 FROM win_notices
  UNION ALL
  SELECT impid, 0, 0, 0, 0, {_b('invalid = 0')}, 0, {_b('invalid = 0')} * income, {_b('invalid = 0')} * cost
  FROM impression_tracks WHERE invalid IS NOT NULL AND income IS NOT NULL AND cost IS NOT NULL
  UNION ALL
  SELECT impid, 0, 0, 0, 0, 0, {_b('invalid = 0')}, {_b('invalid = 0')} * income * 1000, {_b('invalid = 0')} * cost * 1000
  FROM click_tracks WHERE invalid IS NOT NULL AND income IS NOT NULL AND cost IS NOT NULL)
WHERE impid IS NOT NULL GROUP BY impid
"""

DSP_REVENUE_HOURLY = f"""
SELECT dsp_id, date, hour, {_sum(_TM)} FROM {_TRACKER_ROWS} GROUP BY dsp_id, date, hour
"""

ZERO_MEASURE_KEYS = f"""
SELECT {_TK}, date, hour, CAST(COUNT(*) AS BIGINT) AS events FROM {_TRACKER_ROWS}
GROUP BY {_TK}, date, hour
HAVING SUM(imps) = 0 AND SUM(clks) = 0 AND SUM(vimps) = 0 AND SUM(vclks) = 0 AND SUM(income) = 0 AND SUM(cost) = 0
"""

ADSPACE_UNIQUE_REQUESTS_HOURLY = f"""
SELECT {_narrow('request.adspaceid')} AS adspace_id, {_date()} AS date, {_hour()} AS hour,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT impid) AS BIGINT) AS unique_impids
FROM media_bids WHERE time IS NOT NULL AND request.adspaceid IS NOT NULL GROUP BY ALL
"""


def _first_null(log: str, impid: str, fields) -> str:
    cases = " ".join(f"WHEN {f} IS NULL THEN '{f}'" for f in fields)
    any_null = " OR ".join(f"{f} IS NULL" for f in fields)
    return f"SELECT '{log}' AS log, {impid} AS impid, CASE {cases} END AS field FROM {log} WHERE {any_null}"


REPORT_INPUT_REJECTS = " UNION ALL ".join(
    [
        _first_null("media_bids", "impid", ["time", "status", "request.mediaid", "request.adspaceid"]),
        _first_null("dsp_bids", "request.impid", ["time", "policyid", "dspid", "status", "winner"]),
        _first_null("impression_tracks", "impid", _TRACKER_READS),
        _first_null("click_tracks", "impid", _TRACKER_READS),
    ]
)

_IDS = " UNION ".join(
    f"SELECT '{kind}' AS kind, CAST({col} AS BIGINT) AS id FROM {table} WHERE {col} IS NOT NULL"
    for kind, table, col in [
        ("media", "media_bids", "request.mediaid"),
        ("media", "dsp_bids", "mediaid"),
        ("media", "impression_tracks", "mediaid"),
        ("media", "click_tracks", "mediaid"),
        ("media", "win_notices", "mediaid"),
        ("adspace", "media_bids", "request.adspaceid"),
        ("adspace", "dsp_bids", "adspaceid"),
        ("adspace", "impression_tracks", "adspaceid"),
        ("adspace", "click_tracks", "adspaceid"),
        ("adspace", "win_notices", "adspaceid"),
        ("policy", "dsp_bids", "policyid"),
        ("policy", "impression_tracks", "policyid"),
        ("policy", "click_tracks", "policyid"),
        ("dsp", "media_bids", "response.dspid"),
        ("dsp", "dsp_bids", "dspid"),
        ("dsp", "impression_tracks", "dspid"),
        ("dsp", "click_tracks", "dspid"),
        ("dsp", "win_notices", "dspid"),
    ]
)

NARROWED_IDS = f"SELECT kind, id, {_narrow('id')} AS narrowed FROM ({_IDS})"

NARROWED_ID_COLLISIONS = f"""
SELECT kind, narrowed, list_sort(list(id)) AS ids, CAST(COUNT(*) AS INTEGER) AS n
FROM ({NARROWED_IDS}) GROUP BY kind, narrowed HAVING COUNT(*) >= 2
"""

_DELAYS = " UNION ALL ".join(
    f"SELECT '{t}' AS log, {_date()} AS date, {_hour()} AS hour, "
    f"(epoch_us(recv_time) // 1000) - time AS delay_ms FROM {t} WHERE time IS NOT NULL"
    for t in ["media_bids", "dsp_bids", "impression_tracks", "click_tracks", "win_notices"]
)

LATE_ROWS_HOURLY = f"""
SELECT log, date, hour, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(CASE WHEN delay_ms > 600000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(SUM(CASE WHEN delay_ms > 600000 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS late_share
FROM ({_DELAYS}) GROUP BY log, date, hour
"""

DUPLICATE_DELIVERY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{t}' AS log, {impid} AS impid, CAST(SUM(n_) AS BIGINT) AS copies,
       CAST(SUM(n_) - COUNT(*) AS BIGINT) AS identical
FROM (SELECT *, COUNT(*) AS n_ FROM {t} WHERE {impid} IS NOT NULL GROUP BY ALL)
GROUP BY {impid} HAVING SUM(n_) > 1"""
    for t, impid in [
        ("media_bids", "impid"),
        ("dsp_bids", "request.impid"),
        ("impression_tracks", "impid"),
        ("click_tracks", "impid"),
        ("win_notices", "impid"),
    ]
)

_DK = "media_id, adspace_id, policy_id, dsp_id, date, hour"

TRACKER_TOTALS_FROM_DELTAS = f"SELECT {_DK}, {_sum(_TM)} FROM tracker_deltas GROUP BY {_DK}"

TRACKER_REPORT_CORRECTIONS = f"""
SELECT {_DK}, {_sum(_TM)}
FROM (SELECT {_DK}, {', '.join(_TM)} FROM {_TRACKER_ROWS}
      UNION ALL SELECT {_DK}, {', '.join('-' + m for m in _TM)} FROM tracker_deltas)
GROUP BY {_DK} HAVING {' OR '.join(f'SUM({m}) <> 0' for m in _TM)}
"""

_ONCE = f"SELECT DISTINCT ON (stream_id, batch_id, {_DK}) * FROM tracker_deltas"

TRACKER_TOTALS_REPLAY_SAFE = f"SELECT {_DK}, {_sum(_TM)} FROM ({_ONCE}) GROUP BY {_DK}"

TRACKER_TOTALS_UPSERT = TRACKER_TOTALS_REPLAY_SAFE

REPLAYED_BATCHES = f"""
SELECT stream_id, batch_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT row({_DK})) AS BIGINT) AS keys
FROM tracker_deltas GROUP BY stream_id, batch_id HAVING COUNT(*) > COUNT(DISTINCT row({_DK}))
"""

TRACKER_HOURLY_BY_STREAM_KIND = f"""
SELECT split_part(stream_id, '-', 1) AS kind, date, {_sum(_TM)} FROM ({_ONCE}) GROUP BY ALL
"""

TRACKER_DELTA_CHECKS = """
SELECT * FROM (
SELECT stream_id, batch_id, media_id, adspace_id, policy_id, dsp_id, date, hour,
  CASE WHEN imps < 0 OR clks < 0 OR vimps < 0 OR vclks < 0 THEN 'negative_count'
       WHEN vimps > imps THEN 'vimps_gt_imps'
       WHEN vclks > clks THEN 'vclks_gt_clks'
       WHEN hour < 0 OR hour > 23 THEN 'hour_range'
       WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date' END AS rule
FROM tracker_deltas)
WHERE rule IS NOT NULL
"""


CLICK_ATTRIBUTION = """
SELECT impid, adspace_id, time, imp_time,
       CASE WHEN imp_time <= time THEN 'matched' WHEN imp_time > time THEN 'early' ELSE 'no_impression' END AS outcome
FROM (SELECT c.impid, c.adspaceid AS adspace_id, c.time,
             COALESCE((SELECT MAX(i.time) FROM impression_tracks i WHERE i.impid = c.impid AND i.time <= c.time),
                      (SELECT MIN(i.time) FROM impression_tracks i WHERE i.impid = c.impid)) AS imp_time
      FROM click_tracks c WHERE c.time IS NOT NULL)
"""

DSP_OUTAGES = """
WITH moments AS (
  SELECT dspid AS dsp_id, time, COUNT(*) AS calls, COUNT(*) FILTER (status = 408) AS timeouts,
         COUNT(*) FILTER (status IN (400, 500)) AS errs
  FROM dsp_bids WHERE time IS NOT NULL GROUP BY ALL),
runs AS (
  SELECT *, calls = timeouts + errs AS failed, LEAD(time) OVER (PARTITION BY dsp_id ORDER BY time) AS next_time,
         COUNT(*) FILTER (calls > timeouts + errs) OVER (PARTITION BY dsp_id ORDER BY time) AS run
  FROM moments)
SELECT dsp_id, MIN(time) AS from_time, MAX(time) AS until_time, arg_max_null(next_time, time) AS resumed_at,
       CAST(SUM(calls) AS BIGINT) AS calls, CAST(SUM(timeouts) AS BIGINT) AS timeouts, CAST(SUM(errs) AS BIGINT) AS errs
FROM runs WHERE failed GROUP BY dsp_id, run HAVING SUM(calls) >= 3
"""

ADSPACE_FLOOR_PRICES = """
WITH auctions AS (
  SELECT adspaceid AS adspace_id, request.bidtype AS bidtype, request.impid AS impid, MAX(response.price) AS worth
  FROM dsp_bids WHERE status = 200 AND response.price > 0 AND request.impid IS NOT NULL AND request.bidtype IS NOT NULL GROUP BY ALL),
floors AS (
  SELECT f.adspace_id, f.bidtype, f.worth AS floor_price, COUNT(*) AS auctions, COUNT(*) FILTER (a.worth >= f.worth) AS sold
  FROM (SELECT DISTINCT adspace_id, bidtype, worth FROM auctions) f JOIN auctions a USING (adspace_id, bidtype) GROUP BY ALL)
SELECT adspace_id, bidtype, floor_price, auctions, sold, CAST(floor_price AS BIGINT) * sold AS revenue
FROM floors QUALIFY row_number() OVER (PARTITION BY adspace_id, bidtype ORDER BY CAST(floor_price AS BIGINT) * sold DESC, floor_price) = 1
"""

ADSPACE_TRAFFIC_FORECAST = f"""
WITH reqs AS (SELECT adspace_id, hour, date >= '2026-03-02' AS recent FROM ({_MEDIA_ROWS}) WHERE date < '2026-03-08'),
cycle AS (SELECT hour, COUNT(*) FILTER (recent) / (SELECT COUNT(*) FILTER (recent) FROM reqs) AS share FROM reqs GROUP BY hour)
SELECT adspace_id, '2026-03-08' AS date, CAST(h.hour AS INTEGER) AS hour,
       (COUNT(*) FILTER (recent AND r.hour = h.hour) + COUNT(*) FILTER (recent) * COALESCE(ANY_VALUE(share), 0)) / 12.0 AS forecast
FROM reqs r, range(24) h(hour) LEFT JOIN cycle ON cycle.hour = h.hour GROUP BY adspace_id, h.hour
"""


def all_sql() -> dict[str, str]:
    """Every reference query, keyed by the job it states."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(value, str)
    }
