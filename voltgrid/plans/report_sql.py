"""Reference SQL for the rule, report, policy and day-ahead jobs.

Each constant states in plain SQL over the fleet tables (views named after
the tables) what one job returns; tests run them in DuckDB and compare.
The current slot is 40 and the clock origin is 2026-03-02 00:00 UTC.
"""

# Slot counter of a timestamp column ``ts``.
TICK = "floor((epoch_us(ts) - 1772409600000000) / 900000000.0)::BIGINT"

LABEL = """CASE
  WHEN action = 'START_CHARGING' THEN
    CASE WHEN contains(lower(coalesce(reason, '')), 'emergency') THEN 'EMERGENCY' ELSE 'CHARGING' END
  WHEN action = 'SET_TARGET' THEN 'TRANSIT'
  WHEN action = 'STOP_CHARGING' THEN
    CASE WHEN contains(lower(coalesce(reason, '')), 'transit') THEN 'TRANSIT'
         WHEN contains(lower(coalesce(reason, '')), 'full') THEN 'DEFERRED_FULL'
         WHEN contains(lower(coalesce(reason, '')), 'price') THEN 'DEFERRED_PRICE'
         ELSE 'IDLE' END
  ELSE 'IDLE' END"""

PRIORITY_CLASS_SQL = """
SELECT v.car_id, coalesce(v.current_soc, 1.0::DOUBLE) AS soc,
  (CASE WHEN coalesce(v.current_soc, 1.0::DOUBLE) < 0.15::DOUBLE
             OR (v.emergency_charging AND coalesce(v.current_soc, 1.0::DOUBLE) < 0.5::DOUBLE) THEN 1
        WHEN coalesce(list_contains(p.reserved_slots, 40), false) THEN 2 ELSE 3 END)::INTEGER AS priority_class
FROM vehicle_state v LEFT JOIN plans p USING (car_id)
"""

ARRIVAL_CHECK_SQL = """
WITH j AS (
  SELECT v.car_id, p.station_id,
         sqrt((coalesce(v.x, 5.0) - s.x) * (coalesce(v.x, 5.0) - s.x)
              + (coalesce(v.y, 5.0) - s.y) * (coalesce(v.y, 5.0) - s.y)) AS d
  FROM vehicle_state v JOIN plans p USING (car_id) JOIN stations s ON s.station_id = p.station_id)
SELECT car_id, station_id, d AS distance_km, d <= 0.3::DOUBLE AS arrived FROM j
"""

_DUE = """
due AS (
  SELECT v.car_id,
    CASE WHEN p.car_id IS NULL THEN 'no_plan'
         WHEN len(p.reserved_slots) = 0 THEN 'no_slots'
         WHEN p.planned_soc - v.current_soc >= 0.10::DOUBLE THEN 'soc_drop'
         WHEN 40 - p.planned_at_idx >= 16 THEN 'stale'
         WHEN list_max(p.reserved_slots) < 40 THEN 'past' END AS reason
  FROM vehicle_state v LEFT JOIN plans p USING (car_id) WHERE v.current_soc IS NOT NULL)
"""

REPLAN_DUE_SQL = "WITH " + _DUE + """
SELECT car_id, reason IS NOT NULL AS due, reason FROM due
"""

RELEASE_RESERVATIONS_SQL = "WITH " + _DUE + """,
rel AS (SELECT p.car_id, p.station_id, unnest(p.reserved_slots) AS slot
        FROM plans p JOIN due USING (car_id) WHERE due.reason IS NOT NULL)
SELECT r.station_id, r.slot, r.car_id, r.zone_id FROM reservations r
WHERE NOT EXISTS (SELECT 1 FROM rel WHERE rel.car_id = r.car_id AND rel.station_id = r.station_id
                  AND rel.slot = r.slot)
"""

TARGET_COMMANDS_SQL = """
SELECT p.car_id, coalesce(v.car_group, 'heuristic') AS car_group, 'SET_TARGET' AS action, p.station_id,
       s.x AS station_x, s.y AS station_y
FROM plans p JOIN vehicle_state v USING (car_id) JOIN stations s ON s.station_id = p.station_id
"""

APPLY_CHARGE_SQL = f"""
WITH c AS (
  SELECT car_id, action FROM (
    SELECT car_id, action, row_number() OVER (PARTITION BY car_id ORDER BY ts DESC, action DESC) AS rn
    FROM (SELECT DISTINCT * FROM commands WHERE action IN ('START_CHARGING', 'STOP_CHARGING')) d
    WHERE {TICK} = 40) WHERE rn = 1),
j AS (SELECT v.*, c.action, coalesce(v.current_battery_kwh, 60.0::DOUBLE) AS k0 FROM vehicle_state v LEFT JOIN c USING (car_id))
SELECT car_id,
  CASE WHEN action = 'START_CHARGING' THEN greatest(k0, least(60.0::DOUBLE, k0 + 2.75::DOUBLE))
       ELSE current_battery_kwh END AS current_battery_kwh,
  CASE WHEN action = 'START_CHARGING' THEN greatest(k0, least(60.0::DOUBLE, k0 + 2.75::DOUBLE)) / 60.0::DOUBLE
       ELSE current_soc END AS current_soc,
  CASE WHEN action = 'START_CHARGING' THEN true
       WHEN action = 'STOP_CHARGING' AND coalesce(plugged_in, false) THEN false ELSE plugged_in END AS plugged_in,
  CASE WHEN action = 'START_CHARGING' THEN true
       WHEN action = 'STOP_CHARGING' AND coalesce(plugged_in, false) THEN false ELSE managed END AS managed
FROM j
"""

DECISION_LABELS_SQL = f"""
SELECT car_id, ts, action, reason, {LABEL} AS decision_label FROM (SELECT DISTINCT * FROM commands)
"""

COMMAND_CALENDAR_TAGS_SQL = f"""
WITH c AS (SELECT car_id, ts, action, {TICK} AS tick FROM (SELECT DISTINCT * FROM commands)),
k AS (SELECT *, (tick % 96)::INTEGER AS slot, ((tick // 96) % 7)::INTEGER AS weekday FROM c)
SELECT car_id, ts, action, tick, slot, weekday, (slot * 15 // 60)::INTEGER AS hour,
  lpad((slot * 15 // 60)::VARCHAR, 2, '0') || ':' || lpad(((slot * 15) % 60)::VARCHAR, 2, '0') AS label,
  CASE WHEN (weekday = 4 AND slot >= 72) OR weekday = 5 THEN 0.4
       WHEN weekday = 6 THEN 0.7
       WHEN weekday <= 3 AND slot < 32 THEN 0.3
       WHEN weekday <= 3 AND slot BETWEEN 64 AND 79 THEN 2.5
       ELSE 1.0 END::DOUBLE AS demand_factor
FROM k
"""

COMMAND_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM commands"

GROUP_TICK_METRICS_SQL = f"""
WITH t AS (
  SELECT {TICK} AS tick, CASE WHEN car_group = 'ai' THEN 'ai' ELSE 'heuristic' END AS g, *
  FROM (SELECT DISTINCT * FROM commands WHERE action IN ('START_CHARGING', 'STOP_CHARGING'))),
dense AS (SELECT tick, g FROM (SELECT DISTINCT tick FROM t) CROSS JOIN (VALUES ('ai'), ('heuristic')) v(g)),
agg AS (
  SELECT tick, g, count(*) AS car_count,
    count(*) FILTER (WHERE action = 'START_CHARGING' AND charging_price IS NOT NULL AND charging_price <> 0) AS charge_count,
    count(*) FILTER (WHERE contains(lower(reason), 'emergency')) AS emergency_count,
    avg(charging_price * 2.75 / 1000) FILTER (WHERE action = 'START_CHARGING' AND charging_price IS NOT NULL
                                              AND charging_price <> 0) AS c,
    avg(coalesce(new_soc, 0.0)) AS s
  FROM t GROUP BY 1, 2)
SELECT dense.tick, dense.g AS fleet_group, coalesce(car_count, 0) AS car_count,
  coalesce(charge_count, 0) AS charge_count, coalesce(emergency_count, 0) AS emergency_count,
  coalesce(round(c, 5), 0.0) AS avg_cost_eur, coalesce(round(s, 4), 0.0) AS avg_soc
FROM dense LEFT JOIN agg USING (tick, g)
"""

STATION_START_DISTRIBUTION_SQL = """
WITH s AS (SELECT DISTINCT * FROM commands
           WHERE action = 'START_CHARGING' AND station_id IS NOT NULL AND station_id <> ''),
c AS (SELECT CASE WHEN car_group = 'heuristic' OR car_group IS NULL THEN 'heuristic' ELSE 'ai' END AS fleet_group,
             station_id, count(*) AS starts FROM s GROUP BY 1, 2),
sm AS (SELECT fleet_group,
              string_agg(upper(replace(station_id, 'station_', '')) || ':' || starts::VARCHAR, '  ' ORDER BY station_id)
                AS summary
       FROM c GROUP BY 1)
SELECT c.fleet_group, c.station_id, c.starts, sm.summary FROM c JOIN sm USING (fleet_group)
"""

ENERGY_COST_PER_CAR_DAY_SQL = """
SELECT car_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_slots, 2.75 * count(*) AS energy_kwh,
  sum(coalesce(charging_price, 0.0) * 2.75 / 1000) AS cost_eur, avg(charging_price) AS avg_price,
  count(DISTINCT station_id) AS stations
FROM (SELECT DISTINCT * FROM commands WHERE action = 'START_CHARGING' AND car_id IS NOT NULL)
GROUP BY 1, 2
"""

STATION_UTILIZATION_DAILY_SQL = """
WITH s AS (SELECT DISTINCT * FROM commands WHERE action = 'START_CHARGING'),
a AS (SELECT station_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n, count(DISTINCT car_id) AS cars,
             sum(coalesce(charging_price, 0.0) * 2.75 / 1000) AS rev
      FROM s WHERE station_id IS NOT NULL GROUP BY 1, 2)
SELECT st.station_id, d.day, coalesce(a.n, 0) AS car_slots, coalesce(a.cars, 0) AS distinct_cars,
  CASE WHEN st.capacity <> 0 THEN coalesce(a.n, 0)::DOUBLE / (st.capacity * 96) END AS utilization,
  coalesce(a.rev, 0.0) AS revenue_eur
FROM stations st CROSS JOIN (VALUES (DATE '2026-03-02'), (DATE '2026-03-03')) d(day)
LEFT JOIN a ON a.station_id = st.station_id AND a.day = d.day
"""

RESERVATION_NO_SHOWS_SQL = f"""
WITH e AS (SELECT DISTINCT car_id, station_id, unnest(reserved_slots) AS slot FROM plans),
s AS (SELECT DISTINCT car_id, station_id, {TICK} AS tick FROM commands WHERE action = 'START_CHARGING')
SELECT e.car_id, e.slot::INTEGER AS slot, e.station_id,
  EXISTS (SELECT 1 FROM s WHERE s.car_id = e.car_id AND s.station_id = e.station_id AND s.tick = e.slot) AS showed
FROM e
"""

TWIN_PAIR_COMPARISON_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM commands WHERE action IN ('START_CHARGING', 'STOP_CHARGING')),
x AS (SELECT regexp_extract(car_id, '^([ha])_car_(\d+)$', 1) AS side,
             regexp_extract(car_id, '^([ha])_car_(\d+)$', 2) AS num, * FROM d),
per AS (
  SELECT side, num,
    count(*) FILTER (WHERE action = 'START_CHARGING') AS starts,
    count(*) FILTER (WHERE action = 'START_CHARGING' AND contains(lower(reason), 'emergency')) AS em,
    sum(CASE WHEN action = 'START_CHARGING' THEN coalesce(charging_price, 0.0) * 2.75 / 1000 ELSE 0.0 END) AS cost,
    first(new_soc ORDER BY ts DESC, new_soc DESC NULLS LAST) AS last_soc
  FROM x WHERE side <> '' GROUP BY 1, 2)
SELECT h.num::BIGINT AS pair_no, h.starts AS h_starts, a.starts AS a_starts, h.em AS h_emergencies,
  a.em AS a_emergencies, h.cost AS h_cost_eur, a.cost AS a_cost_eur, a.cost - h.cost AS cost_diff,
  h.last_soc AS h_last_soc, a.last_soc AS a_last_soc
FROM per h JOIN per a ON h.num = a.num AND h.side = 'h' AND a.side = 'a'
"""

ZONE_DAILY_REPORT_SQL = """
WITH t AS (SELECT * FROM telemetry WHERE car_id IS NOT NULL AND car_id <> ''),
cars AS (SELECT zone_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT car_id) AS rc FROM t GROUP BY 1, 2),
socs AS (SELECT zone_id, (ts AT TIME ZONE 'UTC')::DATE AS day, avg(current_soc) AS ms
         FROM (SELECT DISTINCT * FROM t)
         WHERE current_soc IS NOT NULL AND NOT isnan(current_soc) AND current_soc >= 0 AND current_soc <= 1
         GROUP BY 1, 2),
s AS (SELECT zone_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n,
             count(*) FILTER (WHERE contains(lower(reason), 'emergency')) AS em,
             sum(coalesce(charging_price, 0.0) * 2.75 / 1000) AS cost
      FROM (SELECT DISTINCT * FROM commands WHERE action = 'START_CHARGING') GROUP BY 1, 2),
k AS (SELECT zone_id, day FROM cars UNION SELECT zone_id, day FROM s)
SELECT k.zone_id, k.day, coalesce(rc, 0) AS reporting_cars, ms AS mean_soc, coalesce(n, 0) AS starts,
  coalesce(em, 0) AS emergency_starts, 2.75 * coalesce(n, 0) AS energy_kwh, coalesce(cost, 0.0) AS cost_eur
FROM k LEFT JOIN cars USING (zone_id, day) LEFT JOIN socs USING (zone_id, day) LEFT JOIN s USING (zone_id, day)
"""

TELEMETRY_QUALITY_REPORT_SQL = """
WITH d AS (SELECT zone_id, count(*) AS nd FROM (SELECT DISTINCT * FROM telemetry) GROUP BY 1)
SELECT t.zone_id, count(*) AS rows,
  count(*) FILTER (WHERE car_id IS NULL) AS null_id,
  count(*) FILTER (WHERE car_id = '') AS empty_id,
  count(*) FILTER (WHERE car_id <> '' AND replace(car_id, ' ', '') = '') AS blank_id,
  count(*) FILTER (WHERE current_soc IS NULL) AS soc_null,
  count(*) FILTER (WHERE isnan(current_soc)) AS soc_nan,
  count(*) FILTER (WHERE NOT isnan(current_soc) AND (current_soc < 0 OR current_soc > 1)) AS soc_out_of_range,
  count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS position_null,
  count(*) - max(d.nd) AS repeated_rows,
  count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 300000000) AS late_rows
FROM telemetry t JOIN d USING (zone_id) GROUP BY t.zone_id
"""

TELEMETRY_GAP_SESSIONS_SQL = """
WITH t AS (SELECT car_id, ts FROM telemetry WHERE car_id IS NOT NULL AND car_id <> ''),
o AS (SELECT car_id, ts,
        CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
             THEN 1 ELSE 0 END AS nw
      FROM t WINDOW w AS (PARTITION BY car_id ORDER BY ts)),
s AS (SELECT car_id, ts, sum(nw) OVER (PARTITION BY car_id ORDER BY ts, nw DESC ROWS UNBOUNDED PRECEDING) AS sn FROM o)
SELECT car_id, sn::INTEGER AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reports
FROM s GROUP BY 1, 2
"""

LATEST_TELEMETRY_SQL = """
SELECT car_id, zone_id, car_group, current_soc, current_battery_kwh, priority, plugged_in, in_transit, x, y,
  target_x, target_y, ts, ingest_ts
FROM (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY ts DESC, ingest_ts DESC,
                                   current_soc DESC NULLS LAST, x DESC NULLS LAST, y DESC NULLS LAST) AS rn
      FROM telemetry WHERE car_id IS NOT NULL AND car_id <> '') WHERE rn = 1
"""

SOC_AT_COMMAND_SQL = """
WITH s AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM commands WHERE action = 'START_CHARGING')),
t AS (SELECT car_id, ts AS rts, ingest_ts, current_soc FROM telemetry WHERE car_id IS NOT NULL AND car_id <> ''),
m AS (SELECT s.rid, t.current_soc, t.rts,
             row_number() OVER (PARTITION BY s.rid ORDER BY t.rts DESC, t.ingest_ts DESC, t.current_soc DESC NULLS LAST)
               AS rn
      FROM s JOIN t ON t.car_id = s.car_id AND t.rts <= s.ts)
SELECT s.car_id, s.ts, s.station_id, m.current_soc AS reported_soc,
  (epoch_us(s.ts) - epoch_us(m.rts)) / 1000000.0 AS staleness_s
FROM s LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (rid)
"""

CHARGING_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM commands WHERE action IN ('START_CHARGING', 'STOP_CHARGING') AND car_id IS NOT NULL),
o AS (SELECT *, lag(action) OVER w AS pa, lag(station_id) OVER w AS ps FROM d
      WINDOW w AS (PARTITION BY car_id ORDER BY ts, action, station_id NULLS FIRST, reason NULLS FIRST)),
r AS (SELECT *, CASE WHEN action = 'START_CHARGING'
                      AND (pa IS NULL OR pa <> 'START_CHARGING' OR ps IS DISTINCT FROM station_id)
                     THEN 1 ELSE 0 END AS nw FROM o),
g AS (SELECT *, sum(nw) OVER (PARTITION BY car_id ORDER BY ts, action, station_id NULLS FIRST, reason NULLS FIRST
                              ROWS UNBOUNDED PRECEDING) AS run FROM r),
runs AS (SELECT car_id, run, first(station_id) AS station_id, min(ts) AS start_ts, count(*) AS n_slots,
           sum(coalesce(charging_price, 0.0) * 2.75 / 1000) AS cost_eur,
           bool_or(coalesce(contains(lower(reason), 'emergency'), false)) AS emergency
         FROM g WHERE action = 'START_CHARGING' AND run > 0 GROUP BY car_id, run),
stops AS (SELECT car_id, run, min(ts) AS stop_ts FROM g WHERE action = 'STOP_CHARGING' AND run > 0 GROUP BY 1, 2)
SELECT r.car_id, r.station_id, r.start_ts, coalesce(s.stop_ts, nx.start_ts) AS end_ts, r.n_slots,
  2.75 * r.n_slots AS energy_kwh, r.cost_eur, r.emergency
FROM runs r LEFT JOIN stops s ON s.car_id = r.car_id AND s.run = r.run
LEFT JOIN runs nx ON nx.car_id = r.car_id AND nx.run = r.run + 1
"""

COMMAND_STATE_SQL = f"""
WITH c AS (SELECT *, {LABEL} AS label FROM (SELECT DISTINCT * FROM commands WHERE car_id IS NOT NULL)),
l AS (SELECT car_id, label FROM (
        SELECT car_id, label, row_number() OVER (PARTITION BY car_id ORDER BY ts DESC, action DESC,
               reason DESC NULLS LAST, station_id DESC NULLS LAST) AS rn FROM c) WHERE rn = 1),
st AS (SELECT car_id, station_id FROM (
        SELECT car_id, station_id, row_number() OVER (PARTITION BY car_id ORDER BY ts DESC, action DESC,
               reason DESC NULLS LAST, station_id DESC NULLS LAST) AS rn
        FROM c WHERE station_id IS NOT NULL AND station_id <> '') WHERE rn = 1),
sl AS (SELECT car_id, reserved_slots FROM (
        SELECT car_id, reserved_slots, row_number() OVER (PARTITION BY car_id ORDER BY ts DESC, action DESC,
               reason DESC NULLS LAST, station_id DESC NULLS LAST) AS rn
        FROM c WHERE action IN ('START_CHARGING', 'STOP_CHARGING')) WHERE rn = 1)
SELECT l.car_id, l.label AS last_label, st.station_id,
  CASE WHEN len(sl.reserved_slots) > 0 THEN sl.reserved_slots END AS reserved_slots
FROM l LEFT JOIN st USING (car_id) LEFT JOIN sl USING (car_id)
"""


GREEDY_POLICY_ACTIONS_SQL = """
WITH q AS (SELECT car_id, state_id,
             coalesce(max(q) FILTER (WHERE action = 0), 0.0) AS q0, coalesce(max(q) FILTER (WHERE action = 1), 0.0) AS q1,
             coalesce(max(q) FILTER (WHERE action = 2), 0.0) AS q2, coalesce(max(q) FILTER (WHERE action = 3), 0.0) AS q3
           FROM q_table GROUP BY 1, 2),
m AS (SELECT *, greatest(q0, q1, q2, q3) AS best FROM q)
SELECT car_id, state_id,
  (CASE WHEN q0 = best THEN 0 WHEN q1 = best THEN 1 WHEN q2 = best THEN 2 ELSE 3 END)::INTEGER AS best_action,
  best AS best_q
FROM m
"""

_HISTORY = """
t AS (SELECT DISTINCT ON (car_id, step) * FROM transitions),
r AS (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY step DESC) AS rn FROM t),
h AS (SELECT car_id, max(step) AS steps, greatest(0.10::DOUBLE, 0.80::DOUBLE * pow(0.997::DOUBLE, max(step))) AS epsilon,
             arg_max(reward, step) AS last_reward, round(avg(reward) FILTER (WHERE rn <= 20), 3) AS avg_reward
      FROM r GROUP BY car_id)
"""

AGENT_HISTORY_SQL = "WITH " + _HISTORY + "SELECT * FROM h"

AGENT_SUMMARY_SQL = "WITH " + _HISTORY + """
SELECT coalesce(round(avg(epsilon), 3), 0.80) AS mean_epsilon, coalesce(sum(steps), 0)::BIGINT AS total_steps,
  count(*) AS agent_count FROM h
"""

TOP_REWARDS_SQL = """
WITH t AS (SELECT DISTINCT ON (car_id, step) * FROM transitions),
r AS (SELECT reward, row_number() OVER (PARTITION BY car_id ORDER BY step DESC) AS rn FROM t),
p AS (SELECT reward FROM r WHERE rn <= 5 ORDER BY reward DESC LIMIT 50)
SELECT (row_number() OVER (ORDER BY reward))::INTEGER AS position, reward FROM p
"""

REWARD_BY_ACTION_DAILY_SQL = """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, action, count(*) AS n, count(DISTINCT car_id) AS n_cars,
  avg(reward) AS avg_reward, min(reward) AS min_reward, max(reward) AS max_reward
FROM (SELECT DISTINCT ON (car_id, step) * FROM transitions) GROUP BY 1, 2
"""

_DEMAND = """
p AS (SELECT zone_id, hour, arg_max_null(price, published_at) AS price FROM day_prices
      WHERE delivery_day = DATE '2026-03-02' GROUP BY 1, 2),
v AS (SELECT car_id, zone_id, current_soc,
        CASE WHEN current_soc < 0.15 THEN 0.4 WHEN current_soc < 0.40 THEN 0.6 WHEN current_soc < 0.60 THEN 0.8
             ELSE 1.0 END::DOUBLE AS target_soc, current_battery_kwh AS kwh
      FROM vehicle_state WHERE car_id IS NOT NULL AND current_soc IS NOT NULL AND current_battery_kwh IS NOT NULL),
dm AS (SELECT v.car_id, v.zone_id, v.current_soc, v.target_soc,
         greatest(0.0::DOUBLE, 60.0::DOUBLE * v.target_soc - v.kwh) AS need_kwh, h.hour::INTEGER AS hour,
         CASE WHEN p.price IS NULL OR isnan(p.price) THEN 999.0 WHEN p.price < 0 THEN 0.0 ELSE p.price END::DOUBLE
           AS price
       FROM v CROSS JOIN range(0, 24) h(hour) LEFT JOIN p ON p.zone_id = v.zone_id AND p.hour = h.hour)
"""

DAY_AHEAD_DEMAND_SQL = "WITH " + _DEMAND + "SELECT car_id, zone_id, target_soc, need_kwh, hour, price FROM dm"

EMERGENCY_FALLBACK_SQL = "WITH " + _DEMAND + """
SELECT car_id, hour AS interval_hour, 11.0::DOUBLE AS power_kw, price FROM dm
WHERE current_soc < 0.15 AND hour BETWEEN 0 AND 3
"""

ORACLES = {
    "priority_class": PRIORITY_CLASS_SQL,
    "arrival_check": ARRIVAL_CHECK_SQL,
    "replan_due": REPLAN_DUE_SQL,
    "release_reservations": RELEASE_RESERVATIONS_SQL,
    "target_commands": TARGET_COMMANDS_SQL,
    "apply_charge": APPLY_CHARGE_SQL,
    "decision_labels": DECISION_LABELS_SQL,
    "command_calendar_tags": COMMAND_CALENDAR_TAGS_SQL,
    "command_log_dedup": COMMAND_LOG_DEDUP_SQL,
    "group_tick_metrics": GROUP_TICK_METRICS_SQL,
    "station_start_distribution": STATION_START_DISTRIBUTION_SQL,
    "energy_cost_per_car_day": ENERGY_COST_PER_CAR_DAY_SQL,
    "station_utilization_daily": STATION_UTILIZATION_DAILY_SQL,
    "reservation_no_shows": RESERVATION_NO_SHOWS_SQL,
    "twin_pair_comparison": TWIN_PAIR_COMPARISON_SQL,
    "zone_daily_report": ZONE_DAILY_REPORT_SQL,
    "telemetry_quality_report": TELEMETRY_QUALITY_REPORT_SQL,
    "telemetry_gap_sessions": TELEMETRY_GAP_SESSIONS_SQL,
    "latest_telemetry": LATEST_TELEMETRY_SQL,
    "soc_at_command": SOC_AT_COMMAND_SQL,
    "charging_sessions": CHARGING_SESSIONS_SQL,
    "command_state": COMMAND_STATE_SQL,
    "day_ahead_demand": DAY_AHEAD_DEMAND_SQL,
    "emergency_fallback": EMERGENCY_FALLBACK_SQL,
}

# Latest row per car among rows meeting a condition, in command-log order.
_LAST = """
{name} AS (SELECT * EXCLUDE (rn) FROM (
  SELECT car_id, {cols}, row_number() OVER (PARTITION BY car_id ORDER BY ts DESC, action DESC,
         reason DESC NULLS LAST, station_id DESC NULLS LAST) AS rn
  FROM c WHERE {cond}) WHERE rn = 1)"""

COMMANDED_VEHICLE_STATE_SQL = "WITH c AS (SELECT DISTINCT * FROM commands WHERE car_id IS NOT NULL),\n" + ",\n".join([
    "k AS (SELECT DISTINCT car_id FROM c)",
    _LAST.format(name="tg", cols="action AS ta, station_x AS tx, station_y AS ty",
                 cond="(action = 'SET_TARGET' AND station_x IS NOT NULL AND station_y IS NOT NULL)"
                      " OR action = 'START_CHARGING'"),
    _LAST.format(name="sc", cols="new_soc", cond="action IN ('START_CHARGING', 'STOP_CHARGING') AND new_soc IS NOT NULL"),
    _LAST.format(name="ps", cols="station_x AS px, station_y AS py",
                 cond="action = 'START_CHARGING' AND station_x IS NOT NULL AND station_y IS NOT NULL"),
    _LAST.format(name="ch", cols="action = 'START_CHARGING' AS charging",
                 cond="action IN ('START_CHARGING', 'STOP_CHARGING')"),
    _LAST.format(name="ix", cols="interval_idx", cond="interval_idx IS NOT NULL"),
    _LAST.format(name="dw", cols="day_of_week", cond="day_of_week IS NOT NULL"),
]) + """
SELECT k.car_id, sc.new_soc AS soc, ps.px AS x, ps.py AS y,
  CASE WHEN tg.ta = 'SET_TARGET' THEN tg.tx END AS target_x, CASE WHEN tg.ta = 'SET_TARGET' THEN tg.ty END AS target_y,
  ch.charging, ch.charging AS parked, ix.interval_idx, dw.day_of_week
FROM k LEFT JOIN tg USING (car_id) LEFT JOIN sc USING (car_id) LEFT JOIN ps USING (car_id)
LEFT JOIN ch USING (car_id) LEFT JOIN ix USING (car_id) LEFT JOIN dw USING (car_id)
"""

FLEET_STATUS_SQL = "WITH cs AS (" + COMMAND_STATE_SQL + """)
SELECT v.car_id, 100.0 * coalesce(v.current_soc, 0.0) AS soc_pct, coalesce(v.current_battery_kwh, 0.0) AS battery_kwh,
  coalesce(v.plugged_in, false) AS plugged_in, v.priority, coalesce(v.current_soc, 0.0) < 0.15 AS critical,
  coalesce(cs.last_label, 'IDLE') AS decision, cs.station_id,
  CASE WHEN coalesce(v.plugged_in, false) AND cs.station_id IS NOT NULL THEN 'charger'
       WHEN coalesce(v.in_transit, false) AND NOT coalesce(v.plugged_in, false) THEN 'target' END AS link
FROM vehicle_state v LEFT JOIN cs USING (car_id)
"""

ACTIVE_BY_GROUP_SQL = "WITH cs AS (" + COMMAND_STATE_SQL + r"""),
cars AS (SELECT v.car_id, CASE WHEN starts_with(v.car_id, 'h_car_') THEN 'heuristic'
                               WHEN starts_with(v.car_id, 'a_car_') THEN 'ai' END AS g, cs.station_id
         FROM vehicle_state v JOIN cs USING (car_id) WHERE v.plugged_in),
per AS (SELECT station_id, g, count(*) AS n, list_sort(list(car_id)) AS roster FROM cars WHERE g IS NOT NULL
        GROUP BY 1, 2),
tot AS (SELECT station_id, sum(n) AS t FROM per GROUP BY 1),
dense AS (SELECT s.station_id, s.capacity, g.g FROM stations s CROSS JOIN (VALUES ('heuristic'), ('ai')) g(g))
SELECT d.station_id, d.g AS fleet_group, coalesce(per.n, 0) AS active, coalesce(per.roster, []::VARCHAR[]) AS roster,
  greatest(d.capacity - coalesce(tot.t, 0), 0)::BIGINT AS free_chargers
FROM dense d LEFT JOIN per ON per.station_id = d.station_id AND per.g = d.g
LEFT JOIN tot ON tot.station_id = d.station_id
"""

WAS_CHARGING_FLAG_SQL = """
SELECT car_id, ts, action,
  coalesce(lag(action) OVER (PARTITION BY car_id ORDER BY ts, action, station_id NULLS FIRST, reason NULLS FIRST)
           = 'START_CHARGING', false) AS was_charging
FROM (SELECT DISTINCT * FROM commands WHERE action IN ('START_CHARGING', 'STOP_CHARGING'))
"""

ORACLES.update({
    "commanded_vehicle_state": COMMANDED_VEHICLE_STATE_SQL,
    "fleet_status": FLEET_STATUS_SQL,
    "active_by_group": ACTIVE_BY_GROUP_SQL,
    "was_charging_flag": WAS_CHARGING_FLAG_SQL,
})

UNMET_DEMAND_DAILY_SQL = """
WITH s AS (SELECT *, lower(coalesce(reason, '')) AS r FROM (SELECT DISTINCT * FROM commands
           WHERE action = 'STOP_CHARGING' AND station_id IS NOT NULL))
SELECT station_id, (ts AT TIME ZONE 'UTC')::DATE AS day,
  count(*) FILTER (WHERE contains(r, 'full')) AS refused,
  count(DISTINCT car_id) FILTER (WHERE contains(r, 'full')) AS refused_cars,
  count(*) FILTER (WHERE contains(r, 'transit')) AS in_transit
FROM s GROUP BY 1, 2
"""

ORACLES["unmet_demand_daily"] = UNMET_DEMAND_DAILY_SQL

STATION_SESSION_STATS_SQL = "WITH sessions AS (" + CHARGING_SESSIONS_SQL + """)
SELECT station_id, (start_ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS sessions, avg(n_slots) AS mean_slots,
  max(n_slots) AS max_slots, count(*) FILTER (WHERE emergency) AS emergency_sessions, sum(energy_kwh) AS energy_kwh
FROM sessions WHERE station_id IS NOT NULL GROUP BY 1, 2
"""

ORACLES["station_session_stats"] = STATION_SESSION_STATS_SQL

EMERGENCY_INCIDENTS_SQL = """
WITH d AS (SELECT car_id, ts, bool_or(action = 'START_CHARGING') AS st,
             bool_or(contains(lower(coalesce(reason, '')), 'emergency') OR new_soc IS NULL OR new_soc < 0.15) AS crit
           FROM commands WHERE action IN ('START_CHARGING', 'STOP_CHARGING') GROUP BY 1, 2),
r AS (SELECT *, count(*) FILTER (WHERE NOT crit) OVER (PARTITION BY car_id ORDER BY ts) AS run,
        lead(ts) OVER (PARTITION BY car_id ORDER BY ts) AS later FROM d),
p AS (SELECT *, row_number() OVER (PARTITION BY car_id, run ORDER BY ts) AS k FROM r WHERE crit)
SELECT car_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS decisions, count(*) FILTER (WHERE st) AS charged_slots,
  coalesce(min(k) FILTER (WHERE st) - 1, count(*)) AS waited_slots, arg_max(coalesce(later > ts, false), ts) AS recovered
FROM p GROUP BY car_id, run
"""

_DECISIONS = """d AS (SELECT *, floor((epoch(ts) - 1772409600) / 900)::BIGINT AS tick FROM (SELECT DISTINCT * FROM commands
  WHERE action IN ('START_CHARGING', 'STOP_CHARGING')))"""

DISPATCH_LOG_AUDIT_SQL = "WITH " + _DECISIONS + """,
load AS (SELECT tick, station_id, count(DISTINCT car_id) AS n FROM d WHERE action = 'START_CHARGING' AND station_id IS NOT NULL GROUP BY 1, 2)
SELECT 'several_decisions' AS rule, tick, car_id AS subject_id, count(*) AS n FROM d GROUP BY tick, car_id HAVING count(*) > 1
UNION ALL SELECT 'no_decision', t.tick, v.car_id, 0 FROM (SELECT DISTINCT tick FROM d) t, (SELECT DISTINCT car_id FROM vehicle_state) v
  WHERE NOT EXISTS (FROM d WHERE d.tick = t.tick AND d.car_id = v.car_id)
UNION ALL SELECT 'over_capacity', tick, station_id, n FROM load JOIN stations USING (station_id) WHERE n > capacity
UNION ALL SELECT 'unknown_station', tick, station_id, n FROM load WHERE station_id NOT IN (SELECT station_id FROM stations)
"""

SATURATION_REPORT_SQL = "WITH " + _DECISIONS + """,
z AS (SELECT zone_id, count(*) AS cars FROM vehicle_state GROUP BY 1),
c AS (SELECT zone_id, nullif(sum(capacity), 0) AS chargers FROM stations GROUP BY 1),
r AS (SELECT zone_id, g.g AS fleet_group, cars / chargers::DOUBLE AS q FROM z LEFT JOIN c USING (zone_id) CROSS JOIN (VALUES ('heuristic'), ('ai')) g(g)),
m AS (SELECT zone_id, CASE WHEN car_group = 'ai' THEN 'ai' ELSE 'heuristic' END AS fleet_group,
        count(*) FILTER (WHERE action = 'START_CHARGING' AND charging_price <> 0) AS charge_count,
        count(*) FILTER (WHERE contains(lower(reason), 'emergency')) AS emergency_count,
        avg(charging_price * 2.75 / 1000) FILTER (WHERE action = 'START_CHARGING' AND charging_price <> 0) AS cost, avg(coalesce(new_soc, 0)) AS soc
      FROM d GROUP BY 1, 2)
SELECT zone_id, fleet_group, q AS cars_per_charger,
  CASE WHEN q IS NULL THEN NULL WHEN q < 3.3 THEN 'optimal' WHEN q < 8.2 THEN 'stressed' WHEN q <= 12.3 THEN 'saturated' ELSE 'paralysed' END AS load_band,
  coalesce(charge_count, 0) AS charge_count, coalesce(emergency_count, 0) AS emergency_count, coalesce(cost, 0) AS avg_cost_eur, coalesce(soc, 0) AS avg_soc
FROM r LEFT JOIN m USING (zone_id, fleet_group)
"""

AGENT_STATS_BY_TICK_SQL = f"""
WITH t AS (SELECT DISTINCT v.zone_id, car_id, step, reward, {TICK.replace('(ts)', '(l.ts)')} AS tick
           FROM transitions l JOIN vehicle_state v USING (car_id)),
known AS (SELECT a.zone_id, a.tick, car_id, step, reward,
            row_number() OVER (PARTITION BY a.zone_id, a.tick, car_id ORDER BY step DESC) AS age
          FROM (SELECT DISTINCT zone_id, tick FROM t) a JOIN t ON t.zone_id = a.zone_id AND t.tick <= a.tick)
SELECT zone_id, tick, count(*) FILTER (WHERE age = 1) AS agent_count, (sum(step) FILTER (WHERE age = 1))::BIGINT AS steps,
  round(avg(greatest(0.10, 0.80 * pow(0.997::DOUBLE, step))) FILTER (WHERE age = 1), 3) AS epsilon,
  list_sort(list_sort(list(reward) FILTER (WHERE age <= 5), 'DESC')[1:50]) AS reward_history
FROM known GROUP BY zone_id, tick
"""

ORACLES |= {
    "emergency_incidents": EMERGENCY_INCIDENTS_SQL,
    "dispatch_log_audit": DISPATCH_LOG_AUDIT_SQL,
    "saturation_report": SATURATION_REPORT_SQL,
}

DRIVING_ENERGY_DAILY_SQL = """
WITH reports AS (
  SELECT car_id, ts, x, y, current_battery_kwh AS kwh,
    row_number() OVER (PARTITION BY car_id, ts ORDER BY ingest_ts DESC, current_battery_kwh DESC, x DESC, y DESC) AS place
  FROM telemetry
  WHERE regexp_matches(car_id, '\\S') AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(current_battery_kwh)
), legs AS (
  SELECT car_id, date_add(DATE '1970-01-01', (epoch_us(ts) // 86400000000)::INTEGER)::DATE AS day,
    sqrt((x - lag(x) OVER w) * (x - lag(x) OVER w) + (y - lag(y) OVER w) * (y - lag(y) OVER w)) AS km, kwh - lag(kwh) OVER w AS rise
  FROM reports WHERE place = 1 WINDOW w AS (PARTITION BY car_id ORDER BY ts)
)
SELECT car_id, day, count(*) AS legs, sum(km) AS km, sum(greatest(-rise, 0)) AS used_kwh, sum(greatest(rise, 0)) AS charged_kwh,
  CASE WHEN sum(km) <> 0 THEN sum(greatest(-rise, 0)) / sum(km) END AS kwh_per_km
FROM legs WHERE rise IS NOT NULL GROUP BY car_id, day
"""
ORACLES["driving_energy_daily"] = DRIVING_ENERGY_DAILY_SQL

COMMAND_COMPLIANCE_SQL = """
WITH told AS (
  SELECT car_id, ts, bool_or(action = 'START_CHARGING') AS start, lead(ts) OVER (PARTITION BY car_id ORDER BY ts) AS until
  FROM commands WHERE action IN ('START_CHARGING', 'STOP_CHARGING') GROUP BY car_id, ts
), reports AS (
  SELECT car_id, ts AS reported, bool_or(plugged_in) AS plugged FROM telemetry WHERE car_id IS NOT NULL AND plugged_in IS NOT NULL GROUP BY car_id, ts
), answers AS (
  SELECT car_id, start, CASE WHEN until IS NULL OR reported <= until THEN plugged END AS plugged
  FROM (SELECT t.car_id, t.start, t.until, r.reported, r.plugged FROM told t ASOF LEFT JOIN reports r ON t.car_id = r.car_id AND t.ts < r.reported)
)
SELECT car_id, count(*) FILTER (start) AS starts, count(*) FILTER (start AND plugged) AS starts_obeyed,
  count(*) FILTER (NOT start) AS stops, count(*) FILTER (NOT start AND NOT plugged) AS stops_obeyed, count(*) FILTER (plugged IS NULL) AS unanswered
FROM answers GROUP BY car_id
"""

STATION_HERDING_BY_GROUP_SQL = f"""
WITH s AS (
  SELECT zone_id, CASE WHEN car_group = 'ai' THEN 'ai' ELSE 'heuristic' END AS fleet_group, {TICK} AS tick, car_id, station_id, charging_price
  FROM (SELECT DISTINCT * FROM commands WHERE action = 'START_CHARGING' AND station_id IS NOT NULL)
), car AS (SELECT DISTINCT zone_id, fleet_group, tick, car_id FROM s),
met AS (SELECT a.zone_id, a.fleet_group, count(*) AS pairs FROM car a JOIN car b USING (zone_id, fleet_group, tick) WHERE a.car_id < b.car_id GROUP BY ALL),
same AS (
  SELECT zone_id, fleet_group, count(*) AS same_station_pairs
  FROM (SELECT DISTINCT a.zone_id, a.fleet_group, a.tick, a.car_id, b.car_id AS other FROM s a JOIN s b USING (zone_id, fleet_group, tick, station_id) WHERE a.car_id < b.car_id)
  GROUP BY ALL
), price AS (
  SELECT zone_id, fleet_group, avg(charging_price / base_price) FILTER (base_price > 0) AS price_ratio
  FROM s LEFT JOIN (SELECT station_id, base_price FROM stations) USING (station_id) GROUP BY zone_id, fleet_group
)
SELECT zone_id, fleet_group, coalesce(pairs, 0) AS pairs, coalesce(same_station_pairs, 0) AS same_station_pairs,
  CASE WHEN pairs > 0 THEN coalesce(same_station_pairs, 0) / pairs END AS herding, price_ratio
FROM price LEFT JOIN met USING (zone_id, fleet_group) LEFT JOIN same USING (zone_id, fleet_group)
"""
ORACLES |= {"command_compliance": COMMAND_COMPLIANCE_SQL, "station_herding_by_group": STATION_HERDING_BY_GROUP_SQL}
