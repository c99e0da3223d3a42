"""Reference SQL for the board and routing jobs.

Each constant states, in plain SQL over the fleet tables (registered as views
under their table names), what one job returns. Tests run them in DuckDB and
compare with the Spark result.
"""

# Shared pieces: the priced station x slot grid at the current slot 40.
_GRID = """
cnt AS (SELECT station_id, slot, count(*) AS c FROM reservations GROUP BY 1, 2),
grid AS (
  SELECT s.station_id, s.zone_id, s.station_ord, s.base_price, s.capacity, s.x, s.y, g.slot,
         coalesce(cnt.c, 0) AS c,
         s.base_price * CASE WHEN coalesce(cnt.c, 0)::DOUBLE / greatest(s.capacity, 1) <= 0.30 THEN 0.6
                             WHEN coalesce(cnt.c, 0)::DOUBLE / greatest(s.capacity, 1) <= 0.60 THEN 1.0
                             ELSE 1.8 END AS price
  FROM stations s CROSS JOIN range(0, 96) g(slot)
  LEFT JOIN cnt ON cnt.station_id = s.station_id AND cnt.slot = g.slot)
"""

BOARD_COUNTS_SQL = """
SELECT station_id, slot, count(*) AS reservation_count FROM reservations GROUP BY 1, 2
"""

NETWORK_SLOT_COUNTS_SQL = """
SELECT zone_id, slot, count(*) AS reservation_count FROM reservations GROUP BY 1, 2
"""

SLOT_PRICE_GRID_SQL = "WITH " + _GRID + """
SELECT station_id, zone_id, slot::INTEGER AS slot, c AS reservation_count, price AS projected_price,
       c >= capacity AS is_full
FROM grid
"""

NETWORK_PRICE_CURVE_SQL = "WITH " + _GRID + """
SELECT zone_id, slot::INTEGER AS slot,
       round(sum(round(price, 4) * capacity) / greatest(sum(capacity), 1)::DOUBLE, 4) AS avg_projected_price
FROM grid GROUP BY zone_id, slot
"""

TRAVEL_EDGES_SQL = """
WITH v AS (SELECT car_id, zone_id, coalesce(x, 5.0) AS cx, coalesce(y, 5.0) AS cy FROM vehicle_state)
SELECT v.car_id, s.station_id, v.zone_id,
       sqrt((v.cx - s.x) * (v.cx - s.x) + (v.cy - s.y) * (v.cy - s.y)) AS distance_km,
       2 * sqrt((v.cx - s.x) * (v.cx - s.x) + (v.cy - s.y) * (v.cy - s.y)) * 0.2 * s.base_price / 1000
         AS travel_cost_eur
FROM v JOIN stations s ON s.zone_id = v.zone_id
"""

CHARGE_NEED_SQL = """
WITH v AS (SELECT car_id, coalesce(current_soc, 1.0) AS soc FROM vehicle_state)
SELECT car_id, soc,
       CASE WHEN soc < 0.15 THEN 0.5 WHEN soc < 0.5 THEN 1.0 END AS target_soc,
       soc < 0.15 AS emergency,
       CASE WHEN soc < 0.15 THEN CAST(ceil((0.5 - soc) * 60 * 1.0 / 2.75) AS INTEGER)
            WHEN soc < 0.5 THEN CAST(ceil((1.0 - soc) * 60 * 1.15 / 2.75) AS INTEGER)
            ELSE 0 END AS slots_needed
FROM v
"""

# Least-cost station for cars with 0.15 <= SOC < 0.50 at slot 40.
BEST_STATION_SQL = "WITH " + _GRID + """,
v AS (
  SELECT car_id, zone_id, coalesce(x, 5.0) AS cx, coalesce(y, 5.0) AS cy,
         CAST(ceil((1.0 - current_soc) * 60 * 1.15 / 2.75) AS INTEGER) AS n
  FROM vehicle_state WHERE current_soc >= 0.15 AND current_soc < 0.50),
ranked AS (
  SELECT station_id, slot, price, row_number() OVER (PARTITION BY station_id ORDER BY price, slot) AS r
  FROM grid WHERE slot >= 40 AND c < capacity),
pairs AS (
  SELECT v.car_id, s.station_id, s.station_ord, v.n,
         2 * sqrt((v.cx - s.x) * (v.cx - s.x) + (v.cy - s.y) * (v.cy - s.y)) * 0.2 * s.base_price / 1000 AS travel
  FROM v JOIN stations s ON s.zone_id = v.zone_id),
q AS (
  SELECT p.car_id, p.station_id, p.station_ord, p.travel, p.n,
         sum(r.price * 2.75 / 1000 ORDER BY r.r) AS charge,
         list_sort(list(r.slot::INTEGER)) AS slots, count(*) AS k
  FROM pairs p JOIN ranked r ON r.station_id = p.station_id AND r.r <= p.n
  GROUP BY p.car_id, p.station_id, p.station_ord, p.travel, p.n),
ok AS (SELECT *, travel + charge AS total FROM q WHERE k = n)
SELECT car_id, station_id, slots, travel AS travel_cost_eur, charge AS charge_cost_eur, total AS total_cost_eur
FROM (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY total, station_ord) AS rn FROM ok)
WHERE rn = 1
"""

NEAREST_AVAILABLE_STATION_SQL = "WITH " + _GRID + """,
v AS (SELECT car_id, zone_id, coalesce(x, 5.0) AS cx, coalesce(y, 5.0) AS cy FROM vehicle_state),
cand AS (
  SELECT v.car_id, g.station_id, g.station_ord,
         sqrt((v.cx - g.x) * (v.cx - g.x) + (v.cy - g.y) * (v.cy - g.y)) AS d
  FROM v JOIN grid g ON g.zone_id = v.zone_id AND g.slot = 40 AND g.c < g.capacity),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY d, station_ord) AS rn FROM cand)
         WHERE rn = 1)
SELECT v.car_id, best.station_id, best.d AS distance_km FROM v LEFT JOIN best USING (car_id)
"""

NEAREST_THREE_STATIONS_SQL = """
WITH v AS (SELECT car_id, zone_id, coalesce(x, 5.0) AS cx, coalesce(y, 5.0) AS cy FROM vehicle_state),
cand AS (
  SELECT v.car_id, s.station_id, sqrt((v.cx - s.x) * (v.cx - s.x) + (v.cy - s.y) * (v.cy - s.y)) AS d,
         row_number() OVER (PARTITION BY v.car_id
                            ORDER BY sqrt((v.cx - s.x) * (v.cx - s.x) + (v.cy - s.y) * (v.cy - s.y)),
                                     s.station_ord) AS rnk
  FROM v JOIN stations s ON s.zone_id = v.zone_id)
SELECT car_id, rnk::INTEGER AS rank, station_id, d AS distance_km FROM cand WHERE rnk <= 3
"""

RESERVED_AT_SLOT_SQL = """
SELECT p.car_id, p.station_id FROM plans p
WHERE list_contains(p.reserved_slots, 40) AND p.car_id IN (SELECT car_id FROM vehicle_state)
"""

BOOK_RESERVATIONS_SQL = """
SELECT DISTINCT station_id, slot, car_id, zone_id FROM (
  SELECT station_id, slot, car_id, zone_id FROM reservations
  UNION ALL
  SELECT station_id, unnest(reserved_slots) AS slot, car_id, zone_id FROM plans)
"""

EXPIRE_RESERVATIONS_SQL = """
SELECT station_id, slot, car_id, zone_id FROM reservations WHERE slot <> 39
"""

MOST_URGENT_PLANNED_SQL = """
WITH c AS (
  SELECT v.car_id, CASE WHEN v.car_id LIKE 'h\\_%' ESCAPE '\\' THEN 'heuristic'
                        WHEN v.car_id LIKE 'a\\_%' ESCAPE '\\' THEN 'ai' END AS fleet_group,
         coalesce(v.current_soc, 1.0) AS soc
  FROM vehicle_state v JOIN plans p USING (car_id) WHERE len(p.reserved_slots) > 0)
SELECT fleet_group, rnk::INTEGER AS rank, car_id, soc FROM (
  SELECT *, row_number() OVER (PARTITION BY fleet_group ORDER BY soc, car_id) AS rnk
  FROM c WHERE fleet_group IS NOT NULL) WHERE rnk <= 25
"""

PLAN_BOARD_CONSISTENCY_SQL = """
WITH e AS (SELECT DISTINCT car_id, station_id, unnest(reserved_slots) AS slot FROM plans),
b AS (SELECT station_id, slot, car_id FROM reservations),
stale AS (SELECT station_id, count(*) AS n FROM b WHERE NOT EXISTS (
            SELECT 1 FROM e WHERE e.station_id = b.station_id AND e.slot = b.slot AND e.car_id = b.car_id)
          GROUP BY 1),
missing AS (SELECT station_id, count(*) AS n FROM e WHERE NOT EXISTS (
            SELECT 1 FROM b WHERE e.station_id = b.station_id AND e.slot = b.slot AND e.car_id = b.car_id)
          GROUP BY 1),
rows_ AS (SELECT station_id, count(*) AS n FROM b GROUP BY 1),
over AS (SELECT c.station_id, count(*) AS n FROM (SELECT station_id, slot, count(*) AS k FROM b GROUP BY 1, 2) c
         JOIN stations s USING (station_id) WHERE c.k > s.capacity GROUP BY 1)
SELECT s.station_id, coalesce(rows_.n, 0) AS board_rows, coalesce(stale.n, 0) AS stale_rows,
       coalesce(missing.n, 0) AS missing_rows, coalesce(over.n, 0) AS overbooked_cells
FROM stations s LEFT JOIN rows_ USING (station_id) LEFT JOIN stale USING (station_id)
LEFT JOIN missing USING (station_id) LEFT JOIN over USING (station_id)
"""

_RANKED = """
ranked AS (
  SELECT station_id, slot, price, row_number() OVER (PARTITION BY station_id ORDER BY price, slot) AS r
  FROM grid WHERE slot >= 40 AND c < capacity)
"""

# Cheapest free future slots at each planned car's station, fewer if fewer exist.
CHEAPEST_SLOTS_SQL = "WITH " + _GRID + "," + _RANKED + """,
need AS (
  SELECT car_id, CASE WHEN coalesce(current_soc, 1.0) < 0.15
                        THEN CAST(ceil((0.5 - coalesce(current_soc, 1.0)) * 60 * 1.0 / 2.75) AS INTEGER)
                      WHEN coalesce(current_soc, 1.0) < 0.5
                        THEN CAST(ceil((1.0 - coalesce(current_soc, 1.0)) * 60 * 1.15 / 2.75) AS INTEGER)
                      ELSE 0 END AS n
  FROM vehicle_state),
p AS (SELECT p.car_id, p.station_id, need.n FROM plans p JOIN need USING (car_id)
      WHERE need.n > 0 AND p.station_id IN (SELECT station_id FROM stations)),
q AS (SELECT p.car_id, p.station_id, p.n, r.slot, r.price, r.r
      FROM p LEFT JOIN ranked r ON r.station_id = p.station_id AND r.r <= p.n)
SELECT car_id, station_id, n AS slots_needed,
  coalesce(list(slot::INTEGER ORDER BY slot) FILTER (WHERE slot IS NOT NULL), []::INTEGER[]) AS slots,
  count(slot)::INTEGER AS n_found,
  coalesce(sum(price * 2.75 / 1000 ORDER BY r), 0.0) AS charge_cost_eur
FROM q GROUP BY car_id, station_id, n
"""

# Earliest free slots at the nearest station not fully booked now, for emergency cars.
EARLIEST_SLOTS_SQL = "WITH " + _GRID + """,
v AS (SELECT car_id, zone_id, coalesce(x, 5.0) AS cx, coalesce(y, 5.0) AS cy, current_soc,
        CAST(ceil((0.5 - current_soc) * 60 / 2.75) AS INTEGER) AS n
      FROM vehicle_state WHERE current_soc IS NOT NULL AND current_soc < 0.15),
cand AS (
  SELECT v.car_id, g.station_id,
         row_number() OVER (PARTITION BY v.car_id ORDER BY
           sqrt((v.cx - g.x) * (v.cx - g.x) + (v.cy - g.y) * (v.cy - g.y)), g.station_ord) AS rk
  FROM v JOIN grid g ON g.zone_id = v.zone_id AND g.slot = 40 AND g.c < g.capacity),
near AS (SELECT car_id, station_id FROM cand WHERE rk = 1),
free AS (SELECT station_id, slot, price, row_number() OVER (PARTITION BY station_id ORDER BY slot) AS r
         FROM grid WHERE slot >= 40 AND c < capacity),
q AS (SELECT near.car_id, near.station_id, v.n, f.slot, f.price, f.r
      FROM near JOIN v USING (car_id) LEFT JOIN free f ON f.station_id = near.station_id AND f.r <= v.n)
SELECT car_id, station_id, n AS slots_needed,
  coalesce(list(slot::INTEGER ORDER BY slot) FILTER (WHERE slot IS NOT NULL), []::INTEGER[]) AS slots,
  count(slot)::INTEGER AS n_found,
  coalesce(sum(price * 2.75 / 1000 ORDER BY r), 0.0) AS charge_cost_eur
FROM q GROUP BY car_id, station_id, n
"""

# Travel, charging and total cost of each planned car at every station of its zone.
ROUTING_MATRIX_SQL = "WITH " + _GRID + "," + _RANKED + """,
cars AS (SELECT v.car_id, v.zone_id, coalesce(v.x, 5.0) AS cx, coalesce(v.y, 5.0) AS cy,
           len(p.reserved_slots) AS n, p.station_id AS plan_station
         FROM vehicle_state v JOIN plans p USING (car_id) WHERE len(p.reserved_slots) > 0),
pairs AS (
  SELECT c.car_id, s.station_id, s.station_ord, s.base_price, c.n, c.plan_station,
         2 * sqrt((c.cx - s.x) * (c.cx - s.x) + (c.cy - s.y) * (c.cy - s.y)) * 0.2 * s.base_price / 1000 AS travel
  FROM cars c JOIN stations s ON s.zone_id = c.zone_id),
charge AS (
  SELECT p.car_id, p.station_id, sum(r.price * 2.75 / 1000 ORDER BY r.r) AS cost
  FROM pairs p JOIN ranked r ON r.station_id = p.station_id AND r.r <= p.n GROUP BY 1, 2),
scored AS (
  SELECT p.*, coalesce(ch.cost, p.n * p.base_price * 2.75 / 1000) AS charge_cost
  FROM pairs p LEFT JOIN charge ch USING (car_id, station_id))
SELECT car_id, station_id, travel AS travel_cost_eur, charge_cost AS charge_cost_eur,
  travel + charge_cost AS total_cost_eur,
  row_number() OVER (PARTITION BY car_id ORDER BY travel + charge_cost, station_ord) = 1 AS is_cheapest,
  station_id = plan_station AS is_chosen
FROM scored
"""
