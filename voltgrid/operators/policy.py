"""Learned routing policy: tabular Q-learning with one table per AI car.

Cars learn independently, so everything partitions by ``car_id``. Feature
encoding and scoring are joins and column expressions; only replaying a
transition log, where each update reads the previous one, runs as a grouped
pandas function per car (a car's log is bounded by its ticks).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.config import DEFAULT, FleetConfig
from voltgrid.functions.columns import round_to, dbl, distance_km, position, soc_or_full, tick_of, travel_cost_eur
from voltgrid.session import cut_lineage

N_ACTIONS = 4
SKIP_ACTION = 3
DIGITS = 13


# Bounds of the three levels of each feature; prices and bookings relate to base price and chargers.
SOC_LEVELS = (0.30, 0.50)
DISTANCE_LEVELS = (3.0, 7.0)
PRICE_LEVELS = (0.9, 1.3)
BUSY_SHARE = 0.6
TREND_LEVELS = (0.8, 1.2)


def _as_int(test):
    return test.cast("int") if isinstance(test, Column) else np.asarray(test).astype(int)


def level(value, bounds, unit=1.0):
    """0, 1 or 2: how many of the two ``bounds``, in ``unit``, the value reaches. Takes columns or arrays."""
    return _as_int(value >= unit * bounds[0]) + _as_int(value >= unit * bounds[1])


def booking_level(booked, capacity):
    """0 for no bookings, 1 below and 2 from six tenths of the chargers on."""
    return _as_int(booked > 0) * (1 + _as_int(booked >= capacity * BUSY_SHARE))


def trend_level(now, ahead):
    """0 if the mean of the next two slots lies well below the current one, 2 if well above, else 1."""
    return 1 + _as_int(ahead > now * TREND_LEVELS[1]) - _as_int(ahead < now * TREND_LEVELS[0])


def station_features(stations: DataFrame, reservations: DataFrame, latest_prices: DataFrame, slot: int) -> DataFrame:
    """Per station: price, booking and trend digits as the agent sees them."""
    lp = latest_prices.select("station_id", F.col("current_price").alias("_live"))
    counts = (reservations.groupBy("station_id")
              .agg(F.count(F.lit(1)).alias("_b"),
                   F.count_if(F.col("slot") == slot).alias("_c0"),
                   F.count_if(F.col("slot") == slot + 1).alias("_c1"),
                   F.count_if(F.col("slot") == slot + 2).alias("_c2")))
    j = stations.select("station_id", "base_price", "capacity").join(lp, "station_id", "left") \
        .join(counts, "station_id", "left")
    price = F.coalesce(F.col("_live"), F.col("base_price"))
    b = F.coalesce(F.col("_b"), F.lit(0))
    c0 = F.coalesce(F.col("_c0"), F.lit(0)).cast("double")
    ahead = (F.coalesce(F.col("_c1"), F.lit(0)) + F.coalesce(F.col("_c2"), F.lit(0))).cast("double") / dbl(2.0)
    price_d = level(price, PRICE_LEVELS, F.col("base_price"))
    book_d = booking_level(b.cast("double"), F.col("capacity").cast("double"))
    trend_d = trend_level(c0, ahead)
    return j.select("station_id", price_d.alias("price_d"), book_d.alias("book_d"), trend_d.alias("trend_d"))


def state_encoding(vehicles: DataFrame, nearest: DataFrame, features: DataFrame) -> DataFrame:
    """The 13-digit base-3 state of each car: charge band, then four digits per nearest station."""
    near = nearest.join(features, "station_id", "left").select(
        "car_id", "rank",
        F.concat(*[F.coalesce(c, F.lit(1)).cast("string") for c in (
            F.col("price_d"), F.col("book_d"), level(F.col("distance_km"), DISTANCE_LEVELS), F.col("trend_d"))]).alias("d4"))
    per_car = near.groupBy("car_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "d4"))).alias("_m"))
    soc = soc_or_full("current_soc")
    v = vehicles.select("car_id", level(soc, SOC_LEVELS).cast("string").alias("_d1")).join(per_car, "car_id", "left")
    parts = [F.coalesce(F.try_element_at(F.col("_m"), F.lit(r)), F.lit("1111")) for r in (1, 2, 3)]
    digits = F.concat(F.col("_d1"), *parts)
    v = v.withColumn("state_digits", digits)
    sid = F.expr(f"aggregate(sequence(1, {DIGITS}), 0, (acc, i) -> acc * 3 + cast(substring(state_digits, i, 1) as int))")
    return v.select("car_id", "state_digits", sid.alias("state_id"))


def q_row(q_table: DataFrame) -> DataFrame:
    """One row per (car, state) with the four action values (missing as 0)."""
    g = q_table.groupBy("car_id", "state_id").agg(
        *[F.max(F.when(F.col("action") == a, F.col("q"))).alias(f"q{a}") for a in range(N_ACTIONS)])
    return g.select("car_id", "state_id", *[F.coalesce(F.col(f"q{a}"), dbl(0.0)).alias(f"q{a}") for a in range(N_ACTIONS)])


def _greedy(cols):
    best = F.greatest(*[F.col(c) for c in cols])
    idx = F.lit(None).cast("int")
    for a in reversed(range(len(cols))):
        idx = F.when(F.col(cols[a]) == best, F.lit(a)).otherwise(idx)
    return idx, best


def greedy_policy_actions(q_table: DataFrame) -> DataFrame:
    """Best action (lowest index among ties) and its value for every learned state."""
    q = q_row(q_table)
    idx, best = _greedy([f"q{a}" for a in range(N_ACTIONS)])
    return q.select("car_id", "state_id", idx.alias("best_action"), best.alias("best_q"))


def uniform_draw(*cols) -> F.Column:
    """A repeatable pseudo-random number in [0, 1) from a hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / dbl(float(1 << 53))


def explore_action_choice(states: DataFrame, q_table: DataFrame, agents: DataFrame, nearest: DataFrame,
                          tick: int, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Epsilon-greedy action per AI car: explore with probability epsilon, else greedy.

    Draws are hashes of (seed, car, tick), so a rerun picks the same actions.
    Unseen states value every action at 0, so greedy picks action 0.
    """
    q = q_row(q_table)
    s = (states.filter(F.col("car_id").startswith("a_car_"))
         .join(q, ["car_id", "state_id"], "left")
         .join(agents.select("car_id", "epsilon"), "car_id", "left"))
    for a in range(N_ACTIONS):
        s = s.withColumn(f"q{a}", F.coalesce(F.col(f"q{a}"), dbl(0.0)))
    greedy, _ = _greedy([f"q{a}" for a in range(N_ACTIONS)])
    eps = F.coalesce(F.col("epsilon"), dbl(cfg.epsilon_start))
    u = uniform_draw(F.lit(cfg.rng_seed), F.col("car_id"), F.lit(tick), F.lit("explore"))
    r = F.floor(uniform_draw(F.lit(cfg.rng_seed), F.col("car_id"), F.lit(tick), F.lit("action")) * N_ACTIONS).cast("int")
    s = s.withColumn("explored", u < eps).withColumn("epsilon", eps) \
        .withColumn("action", F.when(F.col("explored"), r).otherwise(greedy))
    ranks = nearest.select("car_id", (F.col("rank") - 1).alias("action"), "station_id")
    return (s.join(ranks, ["car_id", "action"], "left")
            .select("car_id", "state_id", "epsilon", "explored", "action",
                    F.when(F.col("action") != SKIP_ACTION, F.col("station_id")).alias("station_id")))


def reward_computation(vehicles: DataFrame, plans: DataFrame, stations: DataFrame, latest_prices: DataFrame,
                       cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Learning reward of each AI car's current booking, or the no-booking penalty."""
    st = stations.select("station_id", "base_price", F.col("x").alias("st_x"), F.col("y").alias("st_y"))
    booking = (plans.filter(F.size("reserved_slots") > 0)
               .select("car_id", "station_id", F.size("reserved_slots").alias("n"))
               .join(st, "station_id")
               .join(latest_prices.select("station_id", F.col("current_price").alias("_live")), "station_id", "left"))
    v = (vehicles.filter(F.col("car_id").startswith("a_car_"))
         .select("car_id", soc_or_full("current_soc").alias("soc"), position("x").alias("cx"), position("y").alias("cy"))
         .join(booking, "car_id", "left"))
    price = F.coalesce(F.col("_live"), F.col("base_price"))
    travel = travel_cost_eur(distance_km("cx", "cy", "st_x", "st_y"), "base_price", cfg)
    soc = F.col("soc")
    bonus = F.when(soc < 0.30, dbl(3.0)).when(soc < 0.50, dbl(1.0)).otherwise(dbl(0.0))
    booked = (dbl(2.0) - price / F.col("base_price")) * F.col("n") - dbl(2.0) * travel + bonus
    none = F.when(soc < 0.30, dbl(-5.0)).otherwise(dbl(-1.0))
    reward = F.when(F.col("station_id").isNull(), none).otherwise(round_to(booked, 3))
    return v.select("car_id", "station_id", reward.alias("reward"))


def unique_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.dropDuplicates(["car_id", "step"])


def agent_state(transitions: DataFrame, window: int = 20, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per AI car: updates, exploration rate and its latest ``window`` rewards, newest first."""
    t = unique_transitions(transitions)
    w = Window.partitionBy("car_id").orderBy(F.col("step").desc())
    recent = t.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= window)
    newest_first = F.sort_array(F.collect_list(F.struct("step", "reward")), asc=False)
    g = recent.groupBy("car_id").agg(F.max("step").alias("steps"), F.transform(newest_first, lambda r: r["reward"]).alias("rewards"))
    eps = F.greatest(dbl(cfg.epsilon_min), dbl(cfg.epsilon_start) * F.pow(dbl(cfg.epsilon_decay), F.col("steps")))
    return g.select("car_id", F.col("steps").cast("long").alias("steps"), eps.alias("epsilon"), "rewards")


def reward_summary() -> list[Column]:
    """The last and the mean of ``rewards``."""
    total = F.aggregate("rewards", dbl(0.0), lambda a, r: a + r)
    mean = F.when(F.size("rewards") > 0, round_to(total / F.size("rewards"), 3))
    return [F.get("rewards", 0).alias("last_reward"), mean.alias("avg_reward")]


def agent_history(transitions: DataFrame, window: int = 20, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per AI car: updates, exploration rate, last reward and recent mean reward."""
    return agent_state(transitions, window, cfg).select("car_id", "steps", "epsilon", *reward_summary())


def agent_stats_by_tick(transitions: DataFrame, vehicles: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Agent statistics of each zone as of every tick in which one of its cars learned.

    An agent's counter and its five latest rewards hold from one of its ticks to
    the next, so they are repeated for the ticks between. ``reward_history`` has
    the 50 highest of these rewards in ascending order; Spark cuts the ranking
    to 50 before rows move, so a large zone sends few of them.
    """
    t = (unique_transitions(transitions).join(vehicles.select("car_id", "zone_id"), "car_id")
         .select("zone_id", "car_id", "step", "reward", tick_of("ts", cfg).alias("tick")))
    steps = Window.partitionBy("car_id").orderBy("step")
    held = (t.withColumn("rewards", F.collect_list("reward").over(steps.rowsBetween(-4, 0)))
            .withColumn("until", F.lead("tick").over(steps) - 1))
    asked = t.groupBy("zone_id", "tick").agg(F.lit(True).alias("asked"))
    last = t.groupBy("zone_id").agg(F.max("tick").alias("last"))
    spans = held.join(last, "zone_id").withColumn("until", F.coalesce("until", "last")).filter(F.col("until") >= F.col("tick"))
    states = (spans.select("zone_id", "car_id", "step", "rewards", F.explode(F.sequence("tick", "until")).alias("tick"))
              .join(asked, ["zone_id", "tick"], "left_semi"))
    rate = F.greatest(dbl(cfg.epsilon_min), dbl(cfg.epsilon_start) * F.pow(dbl(cfg.epsilon_decay), F.col("step")))
    totals = states.groupBy("zone_id", "tick").agg(
        F.count(F.lit(1)).alias("agent_count"), F.sum("step").cast("long").alias("steps"), round_to(F.avg(rate), 3).alias("epsilon"))
    best = Window.partitionBy("zone_id", "tick").orderBy(F.desc("reward"))
    top = (states.select("zone_id", "tick", F.explode("rewards").alias("reward"))
           .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= 50)
           .groupBy("zone_id", "tick").agg(F.array_sort(F.collect_list("reward")).alias("reward_history")))
    return totals.join(top, ["zone_id", "tick"])


def agent_summary(history: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    g = history.agg(F.avg("epsilon").alias("_e"), F.sum("steps").alias("_s"), F.count(F.lit(1)).alias("agent_count"))
    return g.select(F.coalesce(round_to("_e", 3), dbl(cfg.epsilon_start)).alias("mean_epsilon"),
                    F.coalesce(F.col("_s"), F.lit(0)).cast("long").alias("total_steps"),
                    F.col("agent_count").cast("long").alias("agent_count"))


def top_rewards(transitions: DataFrame, per_agent: int = 5, k: int = 50) -> DataFrame:
    """The ``k`` highest among every agent's ``per_agent`` latest rewards, ascending."""
    t = unique_transitions(transitions)
    w = Window.partitionBy("car_id").orderBy(F.col("step").desc())
    pool = t.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= per_agent).select("reward")
    top = pool.orderBy(F.col("reward").desc()).limit(k)
    pos = Window.orderBy("reward")
    return top.select(F.row_number().over(pos).cast("int").alias("position"), "reward")


def reward_by_action_daily(transitions: DataFrame) -> DataFrame:
    t = unique_transitions(transitions)
    return (t.groupBy(F.to_date("ts").alias("day"), "action")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("car_id").alias("n_cars"),
                 F.avg("reward").alias("avg_reward"), F.min("reward").alias("min_reward"),
                 F.max("reward").alias("max_reward")))


Q_SCHEMA = "car_id string, state_id int, action int, q double"


def _replay(cfg: FleetConfig):
    alpha, gamma = cfg.alpha, cfg.gamma

    def run(key, q: pd.DataFrame, log: pd.DataFrame) -> pd.DataFrame:
        table: dict[int, np.ndarray] = {}
        for s, a, v in zip(q["state_id"], q["action"], q["q"]):
            table.setdefault(int(s), np.zeros(N_ACTIONS))[int(a)] = v
        log = log.sort_values("step")
        for s, a, r, nxt in zip(log["state_id"], log["action"], log["reward"], log["next_state_id"]):
            row = table.setdefault(int(s), np.zeros(N_ACTIONS))
            best_next = table.setdefault(int(nxt), np.zeros(N_ACTIONS)).max()
            row[int(a)] = row[int(a)] + alpha * (r + gamma * best_next - row[int(a)])
        car = key[0]
        rows = [(car, s, a, float(vals[a])) for s, vals in table.items() for a in range(N_ACTIONS)]
        return pd.DataFrame(rows, columns=["car_id", "state_id", "action", "q"])

    return run


def q_learning_replay(q_table: DataFrame, transitions: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Replay each car's transition log, in step order, into its Q-table.

    Cars are independent: the log and the table are co-grouped by car and each
    group is folded by a pandas function. A car's group holds its own log only,
    bounded by the ticks it has lived.
    """
    log = unique_transitions(transitions).select("car_id", "step", "state_id", "action", "reward", "next_state_id")
    q = q_table.dropDuplicates(["car_id", "state_id", "action"]).select("car_id", "state_id", "action", "q")
    return (q.groupBy("car_id").cogroup(log.groupBy("car_id"))
            .applyInPandas(_replay(cfg), schema=Q_SCHEMA))


def _pair_values(moves: DataFrame, best: DataFrame, cfg: FleetConfig) -> DataFrame:
    """Value of every seen state and action, given the best value of each state (0 if never seen)."""
    ahead = F.coalesce("best", dbl(0.0)) * cfg.gamma
    total = F.sum(F.col("reward") + F.col("n") * ahead)
    return (moves.join(best.withColumnRenamed("state_id", "next_state_id"), "next_state_id", "left")
            .groupBy("state_id", "action").agg(F.sum("n").alias("updates"), (total / F.sum("n")).alias("q")))


def pooled_policy(transitions: DataFrame, precision: float = 1e-5, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One policy learned from the transitions of all cars: the settled value of every seen state and action.

    Transitions are first summed per state, action and next state. The values are
    then recomputed from each other until four more passes change none by more
    than half of ``precision``; as every pass shrinks the error by the discount,
    this always ends, with each value within ``precision`` of its limit. Actions
    never tried in a state are worth 0 there.
    """
    moves = cut_lineage(unique_transitions(transitions).groupBy("state_id", "action", "next_state_id")
                        .agg(F.count(F.lit(1)).alias("n"), F.sum("reward").alias("reward")))
    untried = F.when(F.count(F.lit(1)) < N_ACTIONS, dbl(0.0))
    best = moves.select("state_id").distinct().withColumn("best", dbl(0.0))
    change = precision
    while change > precision / 2:
        later = best
        for _ in range(4):
            later = _pair_values(moves, later, cfg).groupBy("state_id").agg(F.greatest(F.max("q"), untried).alias("best"))
        later = cut_lineage(later)
        moved = later.join(best.withColumnRenamed("best", "before"), "state_id").agg(F.max(F.abs(F.col("best") - F.col("before"))))
        best, change = later, moved.first()[0] or 0.0
    q = _pair_values(moves, best, cfg)
    # Rounding keeps equal values equal whatever the order of their sums.
    tried = F.map_from_entries(F.collect_list(F.struct("action", F.round("q", 7))).over(Window.partitionBy("state_id")))
    values = F.transform(F.sequence(F.lit(0), F.lit(N_ACTIONS - 1)), lambda a: F.coalesce(F.try_element_at("tried", a), dbl(0.0)))
    return (q.withColumn("tried", tried).withColumn("values", values)
            .select("state_id", "action", "updates", "q",
                    (F.array_position("values", F.array_max("values")) - 1 == F.col("action")).alias("is_best")))


def policy_holdout_evaluation(transitions: DataFrame, split: str = "2026-03-03 00:00:00", cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Rewards of unseen decisions that follow the learned policy beside those that don't, per charge band.

    The pooled policy learns from transitions before ``split`` only and is judged on
    the later ones. Actions never tried in a state are worth 0, and of equal actions
    the lowest-numbered one is the policy's.
    """
    t = unique_transitions(transitions)
    early = F.col("ts") < F.lit(split).cast("timestamp")
    learned = pooled_policy(t.filter(early), cfg=cfg)
    tried = F.map_from_entries(F.collect_list(F.struct("action", F.round("q", 7))))
    values = F.transform(F.sequence(F.lit(0), F.lit(N_ACTIONS - 1)), lambda a: F.coalesce(F.try_element_at("tried", a), dbl(0.0)))
    advice = (learned.groupBy("state_id").agg(tried.alias("tried")).withColumn("values", values)
              .select("state_id", (F.array_position("values", F.array_max("values")) - 1).alias("advised")))
    known, follows = F.col("advised").isNotNull(), F.col("advised") == F.col("action")
    return (t.filter(~early).join(advice, "state_id", "left")
            .groupBy(F.floor(F.col("state_id") / 3 ** (DIGITS - 1)).cast("int").alias("soc_band"))
            .agg(F.count("*").alias("decisions"), F.count_if(known).alias("known"), F.count_if(follows).alias("followed"),
                 F.avg(F.when(follows, F.col("reward"))).alias("followed_reward"), F.avg(F.when(~follows, F.col("reward"))).alias("other_reward")))
