"""DuckDB SQL that states what each job returns, as an independent check.

The raw feeds are registered as DuckDB views under their feed names
(``usage_events``, ``profile_installation``, ...). Each constant below is
named for the job whose result it states. Times are decoded as the loads do:
nanoseconds floored to whole microseconds, read as UTC wall clock.
"""


def _ts(col: str) -> str:
    """DuckDB: epoch nanoseconds -> timestamp, flooring below a microsecond."""
    return f"make_timestamp(({col} - ((({col} % 1000) + 1000) % 1000)) // 1000)"


# Typed views of the raw feeds, as the load jobs convert them.
_USAGE_COLS = f"""
    CAST(sid AS VARCHAR) AS sid, CAST(pid AS VARCHAR) AS pid, {_ts('evt_dttm')} AS evt_dttm,
    mb, cc1, cc2, tech, apn_nm, src_nm, {_ts('ld_dttm')} AS ld_dttm"""
USAGE_CTE = f"u AS (SELECT {_USAGE_COLS} FROM usage_events)"
LATE_CTE = f"lb AS (SELECT {_USAGE_COLS} FROM usage_late_batch)"
PROFILE_CTE = f"""p AS (SELECT CAST(pid AS VARCHAR) AS profile, CAST(asset_id AS VARCHAR) AS sim,
    {_ts('beg_dttm')} AS start_ts, {_ts('end_dttm')} AS end_ts, src_cd AS src, {_ts('crt_dttm')} AS crtd_dttm
    FROM profile_installation)"""
PLAN_CTE = f"""h AS (SELECT CAST(asset_id AS VARCHAR) AS asset_id, bundle_id, {_ts('eff_dttm')} AS eff_dttm,
    {_ts('x_dttm')} AS x_dttm, why_cd, {_ts('upd_dttm')} AS upd_dttm FROM sim_card_plan_history)"""
PLAN_UPDATE_CTE = f"""hu AS (SELECT CAST(asset_id AS VARCHAR) AS asset_id, bundle_id, {_ts('eff_dttm')} AS eff_dttm,
    {_ts('x_dttm')} AS x_dttm, why_cd, {_ts('upd_dttm')} AS upd_dttm FROM plan_history_update)"""
RATE_CTE = f"""r AS (SELECT bundle_id, cc1, cc2, tech_cd, CAST({_ts('beg_dttm')} AS DATE) AS beg_dttm,
    CAST({_ts('end_dttm')} AS DATE) AS end_dttm, rt_amt, curr_cd, prio_nbr FROM rate_card)"""
_MB_KEY = "CASE WHEN mb = 0 THEN 0.0 ELSE mb END"
_CLEAN_SUM = "COALESCE(SUM(CASE WHEN NOT isnan({0}) THEN {0} END), 0.0)"

# Rated rows: usage x profile x plan version in force x rate row.
RATED_CTE = f"""{USAGE_CTE}, {PROFILE_CTE}, {PLAN_CTE}, {RATE_CTE},
rated AS (
    SELECT u.sid, u.pid, u.evt_dttm, u.mb, u.tech, p.sim, h.bundle_id, r.rt_amt, r.curr_cd,
           u.mb * r.rt_amt AS cost, r.beg_dttm AS rate_beg, r.end_dttm AS rate_end
    FROM u JOIN p ON u.pid = p.profile
    JOIN h ON p.sim = h.asset_id AND u.evt_dttm BETWEEN h.eff_dttm AND h.x_dttm
    JOIN r ON h.bundle_id = r.bundle_id)"""

TOP_SIM = f"""WITH {USAGE_CTE}
SELECT sid, SUM(mb) AS total_mb FROM u GROUP BY sid
ORDER BY total_mb DESC NULLS LAST, sid ASC NULLS LAST LIMIT 1"""

TOP_SIMS = f"""WITH {USAGE_CTE}, t AS (SELECT sid, SUM(mb) AS total_mb FROM u GROUP BY sid)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_mb DESC NULLS LAST, sid ASC NULLS LAST) AS INTEGER) AS rank, sid, total_mb
FROM t ORDER BY rank LIMIT 10"""

USAGE_BY_SIM = f"WITH {USAGE_CTE} SELECT sid, SUM(mb) AS total_mb FROM u GROUP BY sid"

COUNT_3G_EVENTS = """SELECT CAST(COUNT(*) FILTER (WHERE lower(tech) = '3g') AS BIGINT) AS total_3g_events FROM usage_events"""

DUPLICATE_GROUPS = f"""WITH {USAGE_CTE}
SELECT sid, evt_dttm, {_MB_KEY} AS mb, COUNT(*) AS duplicate_count FROM u
GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"""

DUPLICATE_SUMMARY = f"""WITH {USAGE_CTE}, g AS (
    SELECT COUNT(*) AS n FROM u GROUP BY sid, evt_dttm, {_MB_KEY} HAVING COUNT(*) > 1)
SELECT CAST(SUM(n - 1) AS BIGINT) AS total_duplicate_rows, COUNT(*) AS distinct_duplicate_groups FROM g"""

DUPLICATE_CONFLICTS = f"""WITH {USAGE_CTE}
SELECT sid, evt_dttm, {_MB_KEY} AS mb, COUNT(*) AS duplicate_count,
       COUNT(DISTINCT pid) + MAX(CASE WHEN pid IS NULL THEN 1 ELSE 0 END) AS n_pid,
       COUNT(DISTINCT tech) + MAX(CASE WHEN tech IS NULL THEN 1 ELSE 0 END) AS n_tech
FROM u GROUP BY 1, 2, 3
HAVING COUNT(*) > 1 AND (n_pid > 1 OR n_tech > 1)"""

DEDUP_USAGE = f"""WITH {USAGE_CTE}, ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sid, evt_dttm, {_MB_KEY}
        ORDER BY ld_dttm ASC NULLS LAST, pid ASC NULLS LAST, tech ASC NULLS LAST, cc1 ASC NULLS LAST,
                 cc2 ASC NULLS LAST, apn_nm ASC NULLS LAST, src_nm ASC NULLS LAST) AS rn FROM u)
SELECT sid, pid, evt_dttm, mb, cc1, cc2, tech, apn_nm, src_nm, ld_dttm FROM ranked WHERE rn = 1"""

DAILY_USAGE = f"""WITH {USAGE_CTE}
SELECT CAST(evt_dttm AS DATE) AS event_date, {_CLEAN_SUM.format('mb')} AS total_mb
FROM u WHERE evt_dttm IS NOT NULL GROUP BY 1"""

HOURLY_USAGE = f"""WITH {USAGE_CTE}
SELECT date_trunc('hour', evt_dttm) AS hour_start, COUNT(*) AS n_events, {_CLEAN_SUM.format('mb')} AS total_mb
FROM u WHERE evt_dttm IS NOT NULL GROUP BY 1"""

DAILY_USAGE_BY_TECH = f"""WITH {USAGE_CTE}
SELECT CAST(evt_dttm AS DATE) AS event_date, lower(trim(tech)) AS tech_norm, COUNT(*) AS n_events,
       {_CLEAN_SUM.format('mb')} AS total_mb
FROM u WHERE evt_dttm IS NOT NULL GROUP BY 1, 2"""

USAGE_BY_TECH = f"""WITH {USAGE_CTE}
SELECT lower(trim(tech)) AS tech_norm, COUNT(*) AS n_events, COUNT(DISTINCT sid) AS n_sims,
       {_CLEAN_SUM.format('mb')} AS total_mb FROM u GROUP BY 1"""

USAGE_BY_APN = f"""WITH {USAGE_CTE}
SELECT apn_nm, COUNT(*) AS n_events, COUNT(DISTINCT sid) AS n_sims, {_CLEAN_SUM.format('mb')} AS total_mb
FROM u GROUP BY 1"""

USAGE_BY_NETWORK = f"""WITH {USAGE_CTE}
SELECT cc1, cc2, COUNT(*) AS n_events, COUNT(DISTINCT sid) AS n_sims, {_CLEAN_SUM.format('mb')} AS total_mb,
       MIN(evt_dttm) AS first_event, MAX(evt_dttm) AS last_event FROM u GROUP BY 1, 2"""

TECH_SPELLINGS = """SELECT tech, lower(trim(tech)) AS normalized, COUNT(*) AS n_rows FROM usage_events GROUP BY 1"""

ACTIVE_SIMS_PER_DAY = f"""WITH {USAGE_CTE}
SELECT CAST(evt_dttm AS DATE) AS event_date, COUNT(DISTINCT sid) AS active_sims, COUNT(*) AS n_events
FROM u WHERE evt_dttm IS NOT NULL GROUP BY 1"""

SIM_ACTIVITY_SUMMARY = f"""WITH {USAGE_CTE}
SELECT sid, MIN(evt_dttm) AS first_event, MAX(evt_dttm) AS last_event, COUNT(*) AS n_events,
       COUNT(DISTINCT CAST(evt_dttm AS DATE)) AS active_days, {_CLEAN_SUM.format('mb')} AS total_mb,
       COUNT(DISTINCT pid) AS n_profiles
FROM u WHERE sid IS NOT NULL GROUP BY sid"""

MONTHLY_SIM_USAGE = f"""WITH {USAGE_CTE}
SELECT sid, CAST(date_trunc('month', evt_dttm) AS DATE) AS month, COUNT(*) AS n_events,
       COUNT(DISTINCT CAST(evt_dttm AS DATE)) AS active_days, {_CLEAN_SUM.format('mb')} AS total_mb
FROM u WHERE evt_dttm IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2"""

LOAD_LATENCY_BY_DAY = f"""WITH {USAGE_CTE}, l AS (
    SELECT CAST(evt_dttm AS DATE) AS event_date, epoch_us(ld_dttm) - epoch_us(evt_dttm) AS lat FROM u
    WHERE evt_dttm IS NOT NULL AND ld_dttm IS NOT NULL)
SELECT event_date, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE lat > 3600000000) AS n_late_1h,
       COUNT(*) FILTER (WHERE lat > 86400000000) AS n_late_1d, COUNT(*) FILTER (WHERE lat < 0) AS n_negative,
       CAST(floor(MAX(lat) / 1000000.0) AS BIGINT) AS max_latency_s
FROM l GROUP BY 1"""

TOP_SIMS_PER_DAY = f"""WITH {USAGE_CTE}, d AS (
    SELECT CAST(evt_dttm AS DATE) AS event_date, sid, {_CLEAN_SUM.format('mb')} AS day_mb FROM u
    WHERE evt_dttm IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_date ORDER BY day_mb DESC, sid ASC) AS rank FROM d)
SELECT event_date, CAST(rank AS INTEGER) AS rank, sid, day_mb FROM k WHERE rank <= 3"""

DAILY_USAGE_SPIKES = f"""WITH {USAGE_CTE}, d AS (
    SELECT sid, CAST(evt_dttm AS DATE) AS event_date, {_CLEAN_SUM.format('mb')} AS day_mb FROM u
    WHERE sid IS NOT NULL AND evt_dttm IS NOT NULL GROUP BY 1, 2),
s AS (SELECT sid, AVG(day_mb) AS mean_mb, stddev_pop(day_mb) AS std_mb, COUNT(*) AS n FROM d GROUP BY sid)
SELECT d.sid, d.event_date, d.day_mb, s.mean_mb, s.std_mb FROM d JOIN s USING (sid)
WHERE s.n >= 7 AND d.day_mb > s.mean_mb + 3 * s.std_mb"""

USAGE_BY_FEED = f"""WITH {USAGE_CTE}, k AS (
    SELECT *, MIN(ld_dttm) OVER (PARTITION BY sid, evt_dttm, {_MB_KEY}) AS first_ld FROM u)
SELECT src_nm, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE first_ld IS NOT NULL AND (ld_dttm IS NULL OR ld_dttm > first_ld)) AS n_repeated,
       MIN(ld_dttm) AS first_load, MAX(ld_dttm) AS last_load, {_CLEAN_SUM.format('mb')} AS total_mb
FROM k GROUP BY src_nm"""

USAGE_PERCENTILES_BY_TECH = f"""WITH {USAGE_CTE}, v AS (
    SELECT lower(trim(tech)) AS tech_norm, mb FROM u WHERE mb IS NOT NULL AND NOT isnan(mb)),
o AS (SELECT tech_norm, mb, ROW_NUMBER() OVER (PARTITION BY tech_norm ORDER BY mb) AS rn,
             COUNT(*) OVER (PARTITION BY tech_norm) AS n FROM v)
SELECT tech_norm, MAX(n) AS n_values,
       MAX(CASE WHEN rn = CAST(ceil(0.5 * n) AS BIGINT) THEN mb END) AS p50_mb,
       MAX(CASE WHEN rn = CAST(ceil(0.95 * n) AS BIGINT) THEN mb END) AS p95_mb,
       MAX(mb) AS max_mb
FROM o GROUP BY tech_norm"""

RESTATED_DAILY_USAGE = f"""WITH {USAGE_CTE}, {LATE_CTE}, a AS (
    SELECT sid, evt_dttm, {_MB_KEY} AS mb, FALSE AS late FROM u
    UNION ALL SELECT sid, evt_dttm, {_MB_KEY} AS mb, TRUE AS late FROM lb),
k AS (SELECT sid, evt_dttm, mb, bool_and(late) AS only_late FROM a GROUP BY 1, 2, 3)
SELECT CAST(evt_dttm AS DATE) AS event_date, COUNT(*) AS n_events, {_CLEAN_SUM.format('mb')} AS total_mb,
       {_CLEAN_SUM.format('CASE WHEN only_late THEN mb END')} AS late_mb
FROM k WHERE evt_dttm IS NOT NULL GROUP BY 1"""

EXACT_DUPLICATE_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS repeated_rows, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL HAVING COUNT(*) > 1)"""
    for t in ("usage_events", "usage_late_batch", "profile_installation", "sim_card_plan_history", "plan_history_update", "rate_card")
)

QUARANTINE_USAGE = f"""WITH {USAGE_CTE}
SELECT *, CASE WHEN evt_dttm IS NULL THEN 'null_time' WHEN pid IS NULL THEN 'null_pid'
               WHEN mb IS NULL THEN 'null_mb' ELSE 'nan_mb' END AS reason
FROM u WHERE evt_dttm IS NULL OR pid IS NULL OR mb IS NULL OR isnan(mb)"""

# ---------------------------------------------------------------- pricing

USAGE_WITH_PROFILE = f"""WITH {USAGE_CTE}, {PROFILE_CTE}
SELECT u.sid, u.pid, u.evt_dttm, u.mb, u.tech, p.sim FROM u JOIN p ON u.pid = p.profile"""

USAGE_WITH_PLAN = f"""WITH {USAGE_CTE}, {PROFILE_CTE}, {PLAN_CTE}
SELECT u.sid, u.pid, u.evt_dttm, u.mb, u.tech, p.sim, h.bundle_id, h.eff_dttm, h.x_dttm
FROM u JOIN p ON u.pid = p.profile JOIN h ON p.sim = h.asset_id AND u.evt_dttm BETWEEN h.eff_dttm AND h.x_dttm"""

RATED_USAGE = f"""WITH {RATED_CTE}
SELECT sid, pid, evt_dttm, mb, tech, sim, bundle_id, rt_amt, curr_cd, cost FROM rated"""

TOTAL_COST = f"WITH {RATED_CTE} SELECT SUM(cost) AS total_cost FROM rated"

COST_BREAKDOWN = f"""WITH {RATED_CTE}
SELECT curr_cd, tech, COUNT(*) AS event_count, SUM(mb) AS total_mb, SUM(cost) AS total_cost
FROM rated GROUP BY 1, 2"""

COST_BY_DAY = f"""WITH {RATED_CTE}
SELECT CAST(evt_dttm AS DATE) AS event_date, curr_cd, COUNT(*) AS n_rated_rows, SUM(mb) AS total_mb,
       SUM(cost) AS total_cost FROM rated GROUP BY 1, 2"""

COST_BY_SIM = f"""WITH {RATED_CTE}
SELECT sim, curr_cd, COUNT(*) AS n_rated_rows, SUM(mb) AS total_mb, SUM(cost) AS total_cost
FROM rated GROUP BY 1, 2"""

COST_BY_BUNDLE = f"""WITH {RATED_CTE}
SELECT bundle_id, curr_cd, COUNT(*) AS n_rated_rows, COUNT(DISTINCT sim) AS n_sims, SUM(mb) AS total_mb,
       SUM(cost) AS total_cost FROM rated GROUP BY 1, 2"""

MONTHLY_COST_BY_CURRENCY = f"""WITH {RATED_CTE}
SELECT CAST(date_trunc('month', evt_dttm) AS DATE) AS month, upper(trim(curr_cd)) AS currency,
       COUNT(*) AS n_rated_rows, SUM(cost) AS total_cost FROM rated GROUP BY 1, 2"""

EXPIRED_RATE_CHARGES = f"""WITH {RATED_CTE}
SELECT bundle_id, curr_cd, COUNT(*) AS n_rated_rows, SUM(cost) AS total_cost FROM rated
WHERE CAST(evt_dttm AS DATE) < rate_beg OR CAST(evt_dttm AS DATE) > rate_end GROUP BY 1, 2"""

DEDUP_TOTAL_COST = f"""WITH {USAGE_CTE}, {PROFILE_CTE}, {PLAN_CTE}, {RATE_CTE},
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sid, evt_dttm, {_MB_KEY}
        ORDER BY ld_dttm ASC NULLS LAST, pid ASC NULLS LAST, tech ASC NULLS LAST, cc1 ASC NULLS LAST,
                 cc2 ASC NULLS LAST, apn_nm ASC NULLS LAST, src_nm ASC NULLS LAST) AS rn FROM u),
d AS (SELECT * FROM ranked WHERE rn = 1)
SELECT COUNT(*) AS n_rated_rows, SUM(d.mb * r.rt_amt) AS total_cost
FROM d JOIN p ON d.pid = p.profile
JOIN h ON p.sim = h.asset_id AND d.evt_dttm BETWEEN h.eff_dttm AND h.x_dttm
JOIN r ON h.bundle_id = r.bundle_id"""

RATED_FANOUT_HISTOGRAM = f"""WITH {USAGE_CTE}, {PROFILE_CTE}, {PLAN_CTE}, {RATE_CTE},
ui AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM u),
k AS (SELECT ui.rid, COUNT(r.bundle_id) AS k FROM ui
      LEFT JOIN (p JOIN h ON p.sim = h.asset_id JOIN r ON h.bundle_id = r.bundle_id)
        ON ui.pid = p.profile AND ui.evt_dttm BETWEEN h.eff_dttm AND h.x_dttm
      GROUP BY ui.rid)
SELECT k AS rated_rows_per_event, COUNT(*) AS n_events FROM k GROUP BY 1"""

UNRATED_USAGE = f"""WITH {USAGE_CTE}, {PROFILE_CTE}, {PLAN_CTE}, {RATE_CTE},
ui AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM u),
pf AS (SELECT profile, COUNT(*) AS n_prof, COUNT(sim) AS n_sim FROM p GROUP BY 1),
vh AS (SELECT ui.rid, COUNT(*) AS n_versions,
              SUM((SELECT COUNT(*) FROM r WHERE r.bundle_id = h.bundle_id)) AS n_rated
       FROM ui JOIN p ON ui.pid = p.profile JOIN h ON p.sim = h.asset_id
            AND ui.evt_dttm BETWEEN h.eff_dttm AND h.x_dttm GROUP BY ui.rid),
x AS (SELECT ui.mb, CASE WHEN ui.pid IS NULL THEN 'null_pid' WHEN pf.profile IS NULL THEN 'unknown_pid'
                        WHEN pf.n_sim = 0 THEN 'null_sim' WHEN ui.evt_dttm IS NULL THEN 'null_time'
                        WHEN vh.rid IS NULL THEN 'no_plan' WHEN vh.n_rated = 0 THEN 'no_rate' END AS reason
      FROM ui LEFT JOIN pf ON ui.pid = pf.profile LEFT JOIN vh ON ui.rid = vh.rid)
SELECT reason, COUNT(*) AS n_rows, SUM(mb) AS total_mb FROM x WHERE reason IS NOT NULL GROUP BY 1"""

ASOF_COST_BY_CURRENCY = f"""WITH {USAGE_CTE}, {PROFILE_CTE}, {PLAN_CTE}, {RATE_CTE},
pairs AS (SELECT ROW_NUMBER() OVER () AS pair_id, u.mb, u.evt_dttm, p.sim FROM u JOIN p ON u.pid = p.profile
          WHERE u.pid IS NOT NULL AND u.evt_dttm IS NOT NULL),
cand AS (SELECT pairs.pair_id, pairs.mb, h.bundle_id,
                ROW_NUMBER() OVER (PARTITION BY pairs.pair_id
                    ORDER BY h.eff_dttm DESC, h.upd_dttm DESC NULLS LAST, h.bundle_id ASC) AS rn
         FROM pairs JOIN h ON pairs.sim = h.asset_id AND h.eff_dttm IS NOT NULL AND h.eff_dttm <= pairs.evt_dttm
              AND (h.x_dttm IS NULL OR pairs.evt_dttm < h.x_dttm))
SELECT r.curr_cd, COUNT(*) AS n_rated_rows, SUM(cand.mb * r.rt_amt) AS total_cost
FROM cand JOIN r ON cand.bundle_id = r.bundle_id WHERE cand.rn = 1 GROUP BY 1"""

SID_PROFILE_MISMATCH = f"""WITH {USAGE_CTE}, {PROFILE_CTE}
SELECT u.sid, u.pid, p.sim AS profile_sim, COUNT(*) AS n_pairs, SUM(u.mb) AS total_mb
FROM u JOIN p ON u.pid = p.profile
WHERE p.sim IS NOT NULL AND (u.sid IS NULL OR u.sid <> p.sim) GROUP BY 1, 2, 3"""

USAGE_OUTSIDE_INSTALLATION = f"""WITH {USAGE_CTE}, {PROFILE_CTE},
ui AS (SELECT ROW_NUMBER() OVER () AS rid, pid, evt_dttm FROM u
       WHERE evt_dttm IS NOT NULL AND pid IN (SELECT profile FROM p)),
c AS (SELECT ui.rid, ui.pid, ui.evt_dttm,
             bool_or(p.start_ts IS NOT NULL AND p.start_ts <= ui.evt_dttm
                     AND (p.end_ts IS NULL OR ui.evt_dttm <= p.end_ts)) AS covered
      FROM ui JOIN p ON ui.pid = p.profile GROUP BY 1, 2, 3)
SELECT pid, COUNT(*) FILTER (WHERE NOT covered) AS n_outside, COUNT(*) AS n_usage,
       MIN(evt_dttm) FILTER (WHERE NOT covered) AS first_outside, MAX(evt_dttm) FILTER (WHERE NOT covered) AS last_outside
FROM c GROUP BY pid HAVING COUNT(*) FILTER (WHERE NOT covered) > 0"""

# ---------------------------------------------------------------- plan history and audits

_PLAN_ORDERED = """SELECT *, MAX(COALESCE(x_dttm, TIMESTAMP '9999-12-31 23:59:59.999999')) OVER (
        PARTITION BY asset_id ORDER BY eff_dttm, x_dttm NULLS LAST, bundle_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM h WHERE eff_dttm IS NOT NULL AND (x_dttm IS NULL OR x_dttm >= eff_dttm)"""

PLAN_OVERLAPS = f"""WITH {PLAN_CTE}, o AS ({_PLAN_ORDERED})
SELECT asset_id, eff_dttm, x_dttm, bundle_id,
       CASE WHEN prev_end = eff_dttm THEN 'touch' ELSE 'overlap' END AS kind
FROM o WHERE prev_end >= eff_dttm"""

PROFILE_OVERLAPS = f"""WITH {PROFILE_CTE}, o AS (
    SELECT *, MAX(COALESCE(end_ts, TIMESTAMP '9999-12-31 23:59:59.999999')) OVER (
        PARTITION BY profile ORDER BY start_ts, end_ts NULLS LAST, sim NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM p WHERE start_ts IS NOT NULL AND (end_ts IS NULL OR end_ts >= start_ts))
SELECT profile, sim, start_ts, end_ts, CASE WHEN prev_end = start_ts THEN 'touch' ELSE 'overlap' END AS kind
FROM o WHERE prev_end >= start_ts"""

RATE_RULE_CONFLICTS = f"""WITH {RATE_CTE}, k AS (
    SELECT bundle_id, lower(trim(tech_cd)) AS tech_cd, cc1, cc2, prio_nbr, beg_dttm, end_dttm,
           CAST(COALESCE(beg_dttm, DATE '0001-01-01') AS TIMESTAMP) AS s, CAST(end_dttm AS TIMESTAMP) AS e FROM r),
o AS (SELECT *, MAX(COALESCE(e, TIMESTAMP '9999-12-31 23:59:59.999999')) OVER (
        PARTITION BY bundle_id, tech_cd, cc1, cc2, prio_nbr ORDER BY s, e NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM k WHERE e IS NULL OR e >= s)
SELECT bundle_id, tech_cd, cc1, cc2, prio_nbr, beg_dttm, end_dttm,
       CASE WHEN prev_end = s THEN 'touch' ELSE 'overlap' END AS kind
FROM o WHERE prev_end >= s"""

PLAN_GAPS = f"""WITH {PLAN_CTE}, o AS ({_PLAN_ORDERED})
SELECT DISTINCT asset_id, prev_end AS gap_start, eff_dttm AS gap_end FROM o WHERE eff_dttm > prev_end"""

MERGED_PLAN_INTERVALS = f"""WITH {PLAN_CTE}, o AS (
    SELECT *, MAX(COALESCE(x_dttm, TIMESTAMP '9999-12-31 23:59:59.999999')) OVER (
        PARTITION BY asset_id, bundle_id ORDER BY eff_dttm, x_dttm NULLS LAST, rid
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM (SELECT *, ROW_NUMBER() OVER () AS rid FROM h) h
    WHERE eff_dttm IS NOT NULL AND (x_dttm IS NULL OR x_dttm >= eff_dttm)),
g AS (SELECT *, SUM(CASE WHEN prev_end IS NULL OR eff_dttm > prev_end THEN 1 ELSE 0 END) OVER (
        PARTITION BY asset_id, bundle_id ORDER BY eff_dttm, x_dttm NULLS LAST, rid
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM o)
SELECT asset_id, bundle_id, MIN(eff_dttm) AS start_ts,
       CASE WHEN bool_or(x_dttm IS NULL) THEN NULL ELSE MAX(x_dttm) END AS end_ts, COUNT(*) AS n_versions
FROM g GROUP BY asset_id, bundle_id, grp"""

BUNDLE_TRANSITIONS = f"""WITH {PLAN_CTE}, v AS (SELECT DISTINCT * FROM h WHERE eff_dttm IS NOT NULL),
m AS (SELECT asset_id, LAG(bundle_id) OVER (PARTITION BY asset_id ORDER BY eff_dttm, x_dttm NULLS LAST, bundle_id) AS from_bundle,
             bundle_id AS to_bundle FROM v)
SELECT from_bundle, to_bundle, COUNT(*) AS n_transitions, COUNT(DISTINCT asset_id) AS n_sims
FROM m WHERE from_bundle IS NOT NULL GROUP BY 1, 2"""

PLAN_CHANGE_REASONS = f"""WITH {PLAN_CTE}
SELECT CAST(date_trunc('month', eff_dttm) AS DATE) AS month, lower(trim(why_cd)) AS reason,
       COUNT(*) AS n_versions, COUNT(DISTINCT asset_id) AS n_sims
FROM h WHERE eff_dttm IS NOT NULL GROUP BY 1, 2"""

PLANS_AS_OF = f"""WITH {PLAN_CTE}, v AS (
    SELECT DISTINCT asset_id, bundle_id, eff_dttm, x_dttm FROM h
    WHERE eff_dttm IS NOT NULL AND eff_dttm <= TIMESTAMP '2025-11-01 00:00:00'
      AND (x_dttm IS NULL OR TIMESTAMP '2025-11-01 00:00:00' < x_dttm))
SELECT *, COUNT(*) OVER (PARTITION BY asset_id) AS n_in_force FROM v"""

SIMS_WITHOUT_USAGE = f"""WITH {PLAN_CTE}, t AS (
    SELECT * FROM h WHERE eff_dttm IS NOT NULL AND eff_dttm < TIMESTAMP '2025-12-01 00:00:00'
      AND (x_dttm IS NULL OR x_dttm >= TIMESTAMP '2025-09-01 00:00:00'))
SELECT asset_id, COUNT(*) AS n_versions, arg_min(bundle_id, (-epoch_us(eff_dttm), bundle_id)) AS last_bundle_id
FROM t WHERE asset_id NOT IN (SELECT CAST(sid AS VARCHAR) FROM usage_events WHERE sid IS NOT NULL)
GROUP BY asset_id"""

INVERTED_WINDOWS = f"""WITH {PLAN_CTE}, {PROFILE_CTE}, {RATE_CTE}, w AS (
    SELECT 'sim_card_plan_history' AS table_name, asset_id AS key_value, eff_dttm AS window_start, x_dttm AS window_end
    FROM h WHERE x_dttm < eff_dttm
    UNION ALL SELECT 'profile_installation', profile, start_ts, end_ts FROM p WHERE end_ts < start_ts
    UNION ALL SELECT 'rate_card', CAST(bundle_id AS VARCHAR), CAST(beg_dttm AS TIMESTAMP), CAST(end_dttm AS TIMESTAMP)
    FROM r WHERE end_dttm < beg_dttm)
SELECT table_name, key_value, window_start, window_end, COUNT(*) AS n_rows FROM w GROUP BY 1, 2, 3, 4"""

PK_AUDIT = f"""WITH {PROFILE_CTE}, {PLAN_CTE}
SELECT 'rate_card' AS table_name, CAST(bundle_id AS VARCHAR) AS key_value, COUNT(*) AS n_rows
FROM rate_card WHERE bundle_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'sim_card_plan_history', asset_id, COUNT(*) FROM h WHERE asset_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'profile_installation', profile, COUNT(*) FROM p WHERE profile IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1"""

FK_AUDIT = f"""WITH {USAGE_CTE}, {PROFILE_CTE}, {PLAN_CTE}
SELECT 'usage_events' AS table_name, pid AS key_value, CASE WHEN pid IS NULL THEN 'null' ELSE 'orphan' END AS reason,
       COUNT(*) AS n_rows
FROM u WHERE pid IS NULL OR pid NOT IN (SELECT profile FROM p WHERE profile IS NOT NULL) GROUP BY 2, 3
UNION ALL
SELECT 'profile_installation', sim, CASE WHEN sim IS NULL THEN 'null' ELSE 'orphan' END, COUNT(*)
FROM p WHERE sim IS NULL OR sim NOT IN (SELECT asset_id FROM h) GROUP BY 2, 3
UNION ALL
SELECT 'sim_card_plan_history', CAST(bundle_id AS VARCHAR), CASE WHEN bundle_id IS NULL THEN 'null' ELSE 'orphan' END, COUNT(*)
FROM h WHERE bundle_id IS NULL OR bundle_id NOT IN (SELECT bundle_id FROM rate_card) GROUP BY 2, 3"""

MERGE_PLAN_UPDATES = f"""WITH {PLAN_CTE}, {PLAN_UPDATE_CTE}, a AS (
    SELECT *, 0 AS src FROM h UNION ALL SELECT *, 1 AS src FROM hu),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY asset_id, eff_dttm
        ORDER BY upd_dttm DESC NULLS LAST, src DESC, bundle_id ASC, x_dttm ASC NULLS LAST, why_cd ASC NULLS LAST) AS rn
      FROM a WHERE eff_dttm IS NOT NULL)
SELECT asset_id, bundle_id, eff_dttm, x_dttm, why_cd, upd_dttm, TIMESTAMP '2024-02-01 00:00:00' AS crtd_dttm FROM k WHERE rn = 1
UNION ALL
SELECT asset_id, bundle_id, eff_dttm, x_dttm, why_cd, upd_dttm, TIMESTAMP '2024-02-01 00:00:00' FROM a WHERE eff_dttm IS NULL"""

# ---------------------------------------------------------------- loads

LOAD_RATE_CARD = f"""WITH {RATE_CTE}
SELECT *, TIMESTAMP '2024-02-01 00:00:00' AS crtd_dttm, TIMESTAMP '2024-02-01 00:00:00' AS upd_dttm FROM r"""

LOAD_PLAN_HISTORY = f"""WITH {PLAN_CTE}
SELECT *, TIMESTAMP '2024-02-01 00:00:00' AS crtd_dttm FROM h"""

LOAD_PROFILES = f"""WITH {PROFILE_CTE}
SELECT *, TIMESTAMP '2024-02-01 00:00:00' AS upd_dttm FROM p"""

LOAD_ALL_TABLES = """SELECT (SELECT COUNT(*) FROM rate_card) AS rate_card_rows,
       (SELECT COUNT(*) FROM sim_card_plan_history) AS sim_plan_rows,
       (SELECT COUNT(*) FROM profile_installation) AS profile_rows,
       (SELECT COUNT(*) FROM usage_events) AS usage_event_rows"""

CLUSTERED_USAGE_WRITE = f"""WITH {USAGE_CTE}
SELECT CAST(evt_dttm AS DATE) AS event_date, COUNT(*) AS n_rows FROM u GROUP BY 1"""

CLUSTERED_DIMENSION_WRITE = """SELECT 'profile_installation' AS table_name, COUNT(*) AS n_rows FROM profile_installation
UNION ALL SELECT 'rate_card', COUNT(*) FROM rate_card
UNION ALL SELECT 'sim_card_plan_history', COUNT(*) FROM sim_card_plan_history"""

# ---------------------------------------------------------------- streams (over both deliveries)

_BOTH_CTE = f"{USAGE_CTE}, {LATE_CTE}, b AS (SELECT * FROM u UNION ALL SELECT * FROM lb)"

STREAM_DAILY_USAGE = f"""WITH {_BOTH_CTE}, t AS (
    SELECT CAST(evt_dttm AS DATE) AS event_date, mb,
           (ld_dttm IS NULL OR epoch_us(ld_dttm) - epoch_us(evt_dttm) > 48 * 3600000000) AS late
    FROM b WHERE evt_dttm IS NOT NULL)
SELECT event_date, {_CLEAN_SUM.format('CASE WHEN NOT late THEN mb END')} AS total_mb,
       COUNT(*) FILTER (WHERE NOT late) AS n_events, COUNT(*) FILTER (WHERE late) AS n_dropped_late
FROM t GROUP BY 1"""

STREAM_DEDUP_USAGE = f"""WITH {_BOTH_CTE}, ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sid, evt_dttm, {_MB_KEY}
        ORDER BY ld_dttm ASC NULLS LAST, pid ASC NULLS LAST, tech ASC NULLS LAST, cc1 ASC NULLS LAST,
                 cc2 ASC NULLS LAST, apn_nm ASC NULLS LAST, src_nm ASC NULLS LAST) AS rn FROM b)
SELECT sid, pid, evt_dttm, mb, cc1, cc2, tech, apn_nm, src_nm, ld_dttm FROM ranked WHERE rn = 1"""

STREAM_HOURLY_HEAVY_SIMS = f"""WITH {_BOTH_CTE}
SELECT sid, date_trunc('hour', evt_dttm) AS window_start, {_CLEAN_SUM.format('mb')} AS window_mb, COUNT(*) AS n_events
FROM b WHERE sid IS NOT NULL AND evt_dttm IS NOT NULL GROUP BY 1, 2
HAVING {_CLEAN_SUM.format('mb')} > 500"""

STREAM_RATED_COST_BY_DAY = f"""WITH {_BOTH_CTE}, {PROFILE_CTE}, {PLAN_CTE}, {RATE_CTE},
rated AS (SELECT b.evt_dttm, b.mb, r.curr_cd, b.mb * r.rt_amt AS cost
    FROM b JOIN p ON b.pid = p.profile
    JOIN h ON p.sim = h.asset_id AND b.evt_dttm BETWEEN h.eff_dttm AND h.x_dttm
    JOIN r ON h.bundle_id = r.bundle_id)
SELECT CAST(evt_dttm AS DATE) AS event_date, curr_cd, COUNT(*) AS n_rated_rows, SUM(mb) AS total_mb,
       SUM(cost) AS total_cost FROM rated GROUP BY 1, 2"""

RESOLVE_PLAN_HISTORY = f"""
WITH {PLAN_CTE},
v AS (SELECT asset_id, bundle_id, eff_dttm, nullif(x_dttm, TIMESTAMP '2100-01-01') AS x_dttm, upd_dttm FROM h WHERE eff_dttm IS NOT NULL),
moments AS (SELECT asset_id, eff_dttm AS t FROM v UNION SELECT asset_id, x_dttm FROM v WHERE x_dttm IS NOT NULL),
states AS (SELECT m.asset_id, m.t, (
    SELECT v.bundle_id FROM v WHERE v.asset_id = m.asset_id AND v.eff_dttm <= m.t AND (v.x_dttm IS NULL OR m.t < v.x_dttm)
    ORDER BY v.eff_dttm DESC, v.upd_dttm DESC NULLS LAST, v.bundle_id LIMIT 1) AS bundle_id FROM moments m),
changes AS (SELECT * FROM states QUALIFY bundle_id IS DISTINCT FROM lag(bundle_id) OVER (PARTITION BY asset_id ORDER BY t)),
stretches AS (SELECT asset_id, bundle_id, t AS eff_dttm, lead(t) OVER (PARTITION BY asset_id ORDER BY t) AS x_dttm FROM changes)
SELECT * FROM stretches WHERE bundle_id IS NOT NULL"""

_BILL = """SELECT p.sim, CAST(date_trunc('month', d.evt_dttm) AS DATE) AS month, r.curr_cd, d.mb * r.rt_amt AS cost, {run} AS run
FROM {usage} d JOIN p ON d.pid = p.profile JOIN {plans} h ON p.sim = h.asset_id AND d.evt_dttm BETWEEN h.eff_dttm AND h.x_dttm JOIN r ON h.bundle_id = r.bundle_id"""


def _once(usage: str) -> str:
    """Each session's earliest loaded row."""
    return f"""(SELECT * FROM {usage} QUALIFY ROW_NUMBER() OVER (PARTITION BY sid, evt_dttm, {_MB_KEY} ORDER BY ld_dttm NULLS LAST, pid NULLS LAST) = 1)"""


def _merged(versions: str) -> str:
    """Each plan version's newest row."""
    return f"""(SELECT * FROM {versions} WHERE eff_dttm IS NOT NULL QUALIFY ROW_NUMBER() OVER (
        PARTITION BY asset_id, eff_dttm ORDER BY upd_dttm DESC NULLS LAST, src DESC, bundle_id, x_dttm NULLS LAST) = 1)"""


REBILL_AFTER_CORRECTIONS = f"""WITH {USAGE_CTE}, {LATE_CTE}, {PROFILE_CTE}, {PLAN_CTE}, {PLAN_UPDATE_CTE}, {RATE_CTE},
every_u AS (SELECT * FROM u UNION ALL SELECT * FROM lb), old_h AS (SELECT *, 0 AS src FROM h), every_h AS (SELECT * FROM old_h UNION ALL SELECT *, 1 FROM hu),
bills AS ({_BILL.format(run=1, usage=_once("u"), plans=_merged("old_h"))} UNION ALL {_BILL.format(run=2, usage=_once("every_u"), plans=_merged("every_h"))})
SELECT sim, month, curr_cd, COUNT(*) FILTER (run = 1) AS first_rows, SUM(cost) FILTER (run = 1) AS first_cost,
    COUNT(*) FILTER (run = 2) AS corrected_rows, SUM(cost) FILTER (run = 2) AS corrected_cost FROM bills GROUP BY 1, 2, 3"""

REPAIR_USAGE_PROFILES = f"""WITH {USAGE_CTE}, {PROFILE_CTE}, n AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM u),
c AS (SELECT n.rid, COUNT(DISTINCT p.profile) AS k, MIN(p.profile) AS one FROM n JOIN p
    ON n.sid = p.sim AND p.start_ts <= n.evt_dttm AND (p.end_ts IS NULL OR n.evt_dttm < p.end_ts) GROUP BY 1),
s AS (SELECT n.*, c.one, CASE WHEN n.pid IN (SELECT profile FROM p) THEN 'delivered' WHEN c.k IS NULL THEN 'unresolved'
    WHEN c.k = 1 THEN 'recovered' ELSE 'ambiguous' END AS pid_status FROM n LEFT JOIN c USING (rid))
SELECT sid, CASE WHEN pid_status = 'recovered' THEN one ELSE pid END AS pid, evt_dttm, mb, cc1, cc2, tech, apn_nm, src_nm, ld_dttm,
    pid AS delivered_pid, pid_status FROM s"""

ROAMING_STAYS = f"""WITH {USAGE_CTE},
m AS (SELECT *, lag(cc1) OVER w IS DISTINCT FROM cc1 AS new FROM u WHERE sid IS NOT NULL AND evt_dttm IS NOT NULL AND cc1 IS NOT NULL
    WINDOW w AS (PARTITION BY sid ORDER BY evt_dttm, cc1)),
s AS (SELECT *, SUM(CAST(new AS INT)) OVER (PARTITION BY sid ORDER BY evt_dttm, cc1) AS stay FROM m)
SELECT sid, cc1, MIN(evt_dttm) AS stay_start, MAX(evt_dttm) AS stay_end, COUNT(*) AS n_events,
    COALESCE(SUM(mb) FILTER (NOT isnan(mb)), 0.0) AS total_mb FROM s GROUP BY sid, stay, cc1"""

SIM_COHORT_RETENTION = f"""WITH {USAGE_CTE}, {PLAN_CTE},
c AS (SELECT asset_id, CAST(date_trunc('month', MIN(eff_dttm)) AS DATE) AS cohort_month FROM h WHERE eff_dttm IS NOT NULL GROUP BY 1),
n AS (SELECT cohort_month, COUNT(*) AS cohort_sims FROM c GROUP BY 1),
a AS (SELECT cohort_month, CAST(date_trunc('month', evt_dttm) AS DATE) AS usage_month, COUNT(DISTINCT sid) AS active_sims,
    COALESCE(SUM(mb) FILTER (NOT isnan(mb)), 0.0) AS total_mb FROM u JOIN c ON sid = asset_id WHERE evt_dttm IS NOT NULL GROUP BY 1, 2)
SELECT cohort_month, usage_month, cohort_sims, active_sims, active_sims / cohort_sims AS retention, total_mb
FROM a JOIN n USING (cohort_month) WHERE usage_month >= cohort_month"""

PUBLISH_REPORTS = f"""WITH d AS ({DUPLICATE_GROUPS}), c AS ({COST_BREAKDOWN}), t AS ({DAILY_USAGE})
SELECT 'duplicate_groups' AS report, ROW_NUMBER() OVER (ORDER BY duplicate_count DESC, sid NULLS LAST, evt_dttm NULLS LAST, mb NULLS LAST) AS line,
    CAST(duplicate_count AS DOUBLE) AS measure, sid, evt_dttm, mb, NULL AS curr_cd, NULL AS tech, NULL AS event_date FROM d
UNION ALL SELECT 'cost_breakdown', ROW_NUMBER() OVER (ORDER BY total_cost DESC NULLS LAST, curr_cd NULLS LAST, tech NULLS LAST), total_cost, NULL, NULL, NULL, curr_cd, tech, NULL FROM c
UNION ALL SELECT 'daily_usage', ROW_NUMBER() OVER (ORDER BY event_date), total_mb, NULL, NULL, NULL, NULL, NULL, event_date FROM t"""

SPEND_LIMIT_ALERTS = f"""WITH {RATED_CTE},
g AS (SELECT sim, CAST(date_trunc('month', evt_dttm) AS DATE) AS month, curr_cd, evt_dttm, SUM(cost) AS cost FROM rated
    WHERE cost IS NOT NULL AND NOT isnan(cost) GROUP BY ALL),
s AS (SELECT *, SUM(cost) OVER (PARTITION BY sim, month, curr_cd ORDER BY evt_dttm) AS spend, SUM(cost) OVER (PARTITION BY sim, month, curr_cd) AS month_spend FROM g)
SELECT sim, month, curr_cd, MIN(evt_dttm) AS crossed_at, arg_min(spend, evt_dttm) AS spend_then, MIN(month_spend) AS month_spend
FROM s WHERE spend > 50 GROUP BY 1, 2, 3"""
