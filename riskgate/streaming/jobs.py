"""Streaming jobs: each scores what has landed, or runs on, and returns its table.

``run_...`` functions take a streaming DataFrame and the folder for results, state and
checkpoint; ``table`` reads what they committed.  The ``(spark, root)`` jobs stream raw
tables into a stable folder for each job and input, so a second call goes on where the
first one stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskgate.config import STANDARD_POLICY, ScoringPolicy
from riskgate.functions import rules
from riskgate.functions.clock import utc_hour_start
from riskgate.functions.signatures import verdict
from riskgate.operators import forest as forest_ops
from riskgate.operators import logins as login_ops
from riskgate.operators import profiles as prof
from riskgate.operators import ratelimit
from riskgate.operators import sessions as session_ops
from riskgate.operators.ordered import block_shift, running_max
from riskgate.plans import models
from riskgate.plans.io import job_dir
from riskgate.plans.ledger import Change, Ledger
from riskgate.sources import conform
from riskgate.sources import forest_files as ff
from riskgate.sources.tables import SCHEMAS, read_table
from riskgate.streaming.common import read_table_stream
from riskgate.streaming.intake import follow_table, run_batches, take_rows

SCORES = "rule_score FLOAT, ml_score FLOAT, score FLOAT, decision STRING, risk_level STRING"
LOGIN_DECISIONS = f"seq BIGINT, user_id BIGINT, known_device BOOLEAN, known_location BOOLEAN, {SCORES}"
MODEL_DECISIONS = f"seq BIGINT, user_id BIGINT, model_path STRING, {SCORES}"
SESSION_DECISIONS = f"seq BIGINT, session_id BIGINT, user_id BIGINT, velocity FLOAT, {SCORES}"
IDLE_DECISIONS = "seq BIGINT, session_id BIGINT, user_id BIGINT, restarted BOOLEAN, velocity FLOAT, " + SCORES.replace("ml_score FLOAT, ", "")
ADMISSIONS, VERDICTS = ratelimit.ADMISSIONS, "seq BIGINT, valid BOOLEAN, reason STRING"
HOURLY_COUNTS = "window_start TIMESTAMP, decision STRING, events BIGINT"
CURRENT_RISK = "user_id BIGINT, current_risk_score FLOAT, last_seq BIGINT, last_event_time BIGINT"

# State that the next micro-batch starts from.
PROFILES = "user_id BIGINT, bloom_filter BINARY, login_count BIGINT"
SESSIONS = "session_id BIGINT, event_count INT, total_events BIGINT, recent_seqs ARRAY<BIGINT>, last_base FLOAT, last_event_time BIGINT"
LAST_ACTIONS = "session_id BIGINT, last_seq BIGINT, last_base FLOAT, last_event_time BIGINT"
BUCKETS = "bucket_key BIGINT, tokens FLOAT, last_refill BIGINT, latest BIGINT"
USERS = (
    "user_id BIGINT, live_risk FLOAT, last_event_time BIGINT, last_login_seq BIGINT, last_login_score FLOAT, "
    "last_login_decision STRING, current_risk_score FLOAT"
)


def names(ddl: str) -> list[str]:
    return [c.split()[0] for c in ddl.split(", ")]


def table(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """What the stream in ``out`` has added to table ``name`` so far."""
    return Ledger(spark, out).read(name, schema)


def known_state(change: Change, name: str, key: str, schema: str, rows: DataFrame) -> DataFrame | None:
    """State of the keys that ``rows`` bring, or None before there is any."""
    if not change.ledger.parts(name):
        return None
    return change.ledger.read_keyed(name, [key], schema).join(rows.select(key).distinct(), key, "left_semi")


# ---------------------------------------------------------------- logins


def score_new_logins(logins: DataFrame, change: Change, policy: ScoringPolicy, forests: dict | None = None, follow=None,
                     name: str = "scored") -> DataFrame:
    """Score valid logins that come after all those before, and keep their users' filters and counts."""
    prior = known_state(change, "profiles", "user_id", PROFILES, logins)
    scored = login_ops.score_logins(logins, policy, forests=forests, model_path=follow, prior=prior)
    written = change.add(name, scored.select(*login_ops.DECISION_COLUMNS, "model_path", "timestamp_unix"))
    counts = logins.groupBy("user_id").agg(F.count(F.lit(1)).alias("login_count"))
    profiles = prof.login_filters(logins).join(counts, "user_id").select(*names(PROFILES))
    if prior is not None:
        both = profiles.unionByName(prior)
        profiles = prof.merge_filters(both).join(both.groupBy("user_id").agg(F.sum("login_count").alias("login_count")), "user_id")
    change.upsert("profiles", profiles, ["user_id"])
    return written


def run_login_stream(raw: DataFrame, out: str, policy: ScoringPolicy = STANDARD_POLICY, every: str | None = None,
                     hold_back: int = 0) -> list[StreamingQuery]:
    """Score a login stream by rules and history into the table ``scored``."""

    def step(rows: DataFrame, change: Change, hold: int) -> None:
        logins = take_rows(change, "logins", rows, conform.login_reason, "scored", hold)
        if logins is not None:
            score_new_logins(logins, change, policy)

    return run_batches(raw, out, step, every, hold_back)


def login_decisions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the login table through per-user state; the decisions table."""
    out = job_dir(spark, "login_decisions_stream", root)
    run_login_stream(read_table_stream(spark, root, "login_attempts"), out)
    return table(spark, out, "scored", LOGIN_DECISIONS)


def hourly_counts(scored: DataFrame) -> DataFrame:
    """Decisions per UTC hour of event time; late rows count in their own hour."""
    return scored.groupBy(utc_hour_start(F.col("timestamp_unix")).alias("window_start"), "decision").agg(
        F.count(F.lit(1)).alias("events")
    )


def run_hourly_counts(spark: SparkSession, source: str, out: str, every: str | None = None) -> list[StreamingQuery]:
    """Count the decisions that a login or session stream adds to its table in ``source``, as they come."""
    keys = ["window_start", "decision"]
    log, added = follow_table(spark, source, "scored")

    def step(rows: DataFrame, change: Change, hold: int) -> None:
        scored = added(rows)
        if scored is None:
            return
        new = hourly_counts(scored)
        prior = change.ledger.read_keyed("counts", keys, HOURLY_COUNTS).join(new.select(*keys), keys, "left_semi")
        change.upsert("counts", new.unionByName(prior).groupBy(*keys).agg(F.sum("events").alias("events")), keys)

    return run_batches(log, out, step, every)


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    return Ledger(spark, out).read_keyed("counts", ["window_start", "decision"], HOURLY_COUNTS)


def login_decision_counts_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live hourly login decision counts, fed by the login decisions stream."""
    out = job_dir(spark, "login_decision_counts_hourly_stream", root)
    run_login_stream(read_table_stream(spark, root, "login_attempts"), f"{out}/logins")
    run_hourly_counts(spark, f"{out}/logins", f"{out}/counts")
    return read_hourly_counts(spark, f"{out}/counts")


# ---------------------------------------------------------------- several feeds in one stream


def merge_feeds(**feeds: DataFrame) -> DataFrame:
    """Streams of raw tables as one, so that their rows are taken and committed together."""
    tagged = [rows.withColumn("feed", F.lit(name)) for name, rows in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def feed(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col("feed") == name).select(*names(SCHEMAS[name]))


class ReloadedModels:
    """The models that reload requests have made active so far; each file is loaded once."""

    def __init__(self, files: DataFrame):
        self.files, self.forests = files, {}

    def take(self, requests: DataFrame, change: Change) -> None:
        """Check new requests against the files as they stand now, and log them."""
        known = self.log = change.ledger.read("reloads", f"{SCHEMAS['model_reloads']}, succeeded BOOLEAN")
        if requests.isEmpty():
            return
        requests = conform.distinct_seq(requests)
        new = requests.join(known.select("seq"), "seq", "left_anti").select(*requests.columns)
        written = change.add("reloads", models.reloads_with_outcome(new, ff.model_catalog(self.files)))
        self.log = known.unionByName(written)

    def follow(self):
        """Forests and the choice among them, as ``score_logins`` takes them."""
        successes = self.log.where("succeeded").select("seq", "model_path").distinct()
        missing = sorted(set(models.used_models(successes)) - set(self.forests))
        if missing:
            self.forests |= forest_ops.load_forests(ff.forest_nodes(self.files), missing)
        return dict(self.forests), models.follow_reloads(successes)


def run_login_stream_with_reloads(logins: DataFrame, reloads: DataFrame, files: DataFrame, out: str, policy: ScoringPolicy = STANDARD_POLICY,
                                  every: str | None = None, hold_back: int = 0) -> list[StreamingQuery]:
    """Score a login stream with the model active at each login into the table ``scored``.

    ``reloads`` streams the reload requests, and ``files`` is the table of model files.  A
    request counts for the logins after it that are scored once it has landed."""
    active = ReloadedModels(files)

    def step(rows: DataFrame, change: Change, hold: int) -> None:
        active.take(feed(rows, "model_reloads"), change)
        new = take_rows(change, "logins", feed(rows, "login_attempts"), conform.login_reason, "scored", hold)
        if new is not None:
            score_new_logins(new, change, policy, *active.follow())

    return run_batches(merge_feeds(login_attempts=logins, model_reloads=reloads), out, step, every, hold_back)


def login_decisions_stream_with_reloads(spark: SparkSession, root: str) -> DataFrame:
    """Login decisions from streams of logins and model reloads."""
    out = job_dir(spark, "login_decisions_stream_with_reloads", root)
    stream = lambda name: read_table_stream(spark, root, name)
    run_login_stream_with_reloads(stream("login_attempts"), stream("model_reloads"), read_table(spark, root, "forest_files"), out)
    return table(spark, out, "scored", MODEL_DECISIONS)


# ---------------------------------------------------------------- sessions


def score_new_actions(events: DataFrame, change: Change, policy: ScoringPolicy, name: str = "scored") -> DataFrame:
    """Score valid session actions that come after all those before, and keep their sessions' state."""
    prior = known_state(change, "sessions", "session_id", SESSIONS, events)
    last = None if prior is None else prior.withColumn("last_seq", F.element_at("recent_seqs", -1))
    scored = session_ops.score_sessions(events, policy, block_shift(events), last)
    written = change.add(name, scored.select(*names(SESSION_DECISIONS), "timestamp_unix"))
    recent = session_ops.recent_events(events)
    change.upsert("sessions", recent if prior is None else session_ops.continue_recent_events(recent, prior), ["session_id"])
    return written


def run_session_stream(raw: DataFrame, out: str, policy: ScoringPolicy = STANDARD_POLICY, every: str | None = None,
                       hold_back: int = 0) -> list[StreamingQuery]:
    """Score a session stream into the table ``scored`` and keep the table ``sessions`` of recent events."""

    def step(rows: DataFrame, change: Change, hold: int) -> None:
        events = take_rows(change, "actions", rows, conform.session_reason, "scored", hold)
        if events is not None:
            score_new_actions(events, change, policy)

    return run_batches(raw, out, step, every, hold_back)


def session_decisions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the session table through per-session state; the decisions table."""
    out = job_dir(spark, "session_decisions_stream", root)
    run_session_stream(read_table_stream(spark, root, "session_activity"), out)
    return table(spark, out, "scored", SESSION_DECISIONS)


def read_recent_events(spark: SparkSession, out: str) -> DataFrame:
    return Ledger(spark, out).read_keyed("sessions", ["session_id"], SESSIONS)


def session_recent_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-session recent-event state, upserted from the action stream."""
    out = job_dir(spark, "session_recent_events_stream", root)
    run_session_stream(read_table_stream(spark, root, "session_activity"), out)
    return read_recent_events(spark, out)


def run_current_risk(spark: SparkSession, source: str, out: str, every: str | None = None) -> list[StreamingQuery]:
    """Keep each user's current risk from the decisions that a session stream adds in ``source``."""
    log, added = follow_table(spark, source, "scored")

    def step(rows: DataFrame, change: Change, hold: int) -> None:
        scored = added(rows)
        if scored is not None:
            change.upsert("current_risk", session_ops.current_risk(scored), ["user_id"])

    return run_batches(log, out, step, every)


def read_current_risk(spark: SparkSession, out: str) -> DataFrame:
    return Ledger(spark, out).read_keyed("current_risk", ["user_id"], CURRENT_RISK)


def current_risk_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current risk per user, maintained from the scored session stream."""
    out = job_dir(spark, "current_risk_stream", root)
    run_session_stream(read_table_stream(spark, root, "session_activity"), f"{out}/actions")
    run_current_risk(spark, f"{out}/actions", f"{out}/risk")
    return read_current_risk(spark, f"{out}/risk")


def decision_counts_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live hourly session decision counts, fed by the session decisions stream."""
    out = job_dir(spark, "decision_counts_hourly_stream", root)
    run_session_stream(read_table_stream(spark, root, "session_activity"), f"{out}/actions")
    run_hourly_counts(spark, f"{out}/actions", f"{out}/counts")
    return read_hourly_counts(spark, f"{out}/counts")


def run_expiring_sessions(raw: DataFrame, out: str, idle_seconds: int = 1800, policy: ScoringPolicy = STANDARD_POLICY,
                          every: str | None = None, hold_back: int = 0) -> list[StreamingQuery]:
    """Score a session stream into the table ``scored``, forgetting idle sessions.

    The clock at an action is the latest event time of all actions so far, whatever their
    session.  A session whose last action lies over ``idle_seconds`` behind it has expired
    and starts anew, with velocity 0.  The state holds only sessions that have not expired;
    whether an action without state restarts a session is looked up in the decisions."""

    def step(rows: DataFrame, change: Change, hold: int) -> None:
        events = take_rows(change, "actions", rows, conform.session_reason, "scored", hold)
        if events is None or events.isEmpty():
            return
        ledger, shift = change.ledger, block_shift(events)
        live = ledger.read("live_sessions", LAST_ACTIONS)
        timed = running_max(events, "timestamp_unix", "clock", "seq", shift, ledger.notes.get("clock") and int(ledger.notes["clock"]))
        steps = session_ops.with_velocity(timed, shift, live.join(events.select("session_id").distinct(), "session_id", "left_semi"))
        unknown = steps.where("prev_time is null").select("session_id").distinct()
        returned = ledger.read("scored", IDLE_DECISIONS).select("session_id").join(unknown, "session_id", "left_semi").distinct()
        steps = steps.join(returned.withColumn("returned", F.lit(True)), "session_id", "left")
        idle = F.col("clock") - F.col("prev_time") > idle_seconds
        steps = steps.withColumn("restarted", F.coalesce(idle, "returned", F.lit(False)))
        steps = steps.withColumn("velocity", F.when(F.col("restarted"), rules.f32(0.0)).otherwise(F.col("velocity")))
        change.add("scored", session_ops.score_velocity(steps, policy).select(*names(IDLE_DECISIONS)))
        clock = timed.agg(F.max("clock")).first()[0]
        last = events.withColumn("base", rules.event_type_risk(F.col("event_type"))).groupBy("session_id").agg(
            F.max("seq").alias("last_seq"), F.max_by("base", "seq").alias("last_base"), F.max_by("timestamp_unix", "seq").alias("last_event_time"))
        kept = live.join(last.select("session_id"), "session_id", "left_anti").unionByName(last)
        change.set("live_sessions", kept.where(clock - F.col("last_event_time") <= idle_seconds))
        change.note("clock", clock)

    return run_batches(raw, out, step, every, hold_back)


def session_idle_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Session decisions with state that forgets sessions idle for over thirty minutes."""
    out = job_dir(spark, "session_idle_expiry", root)
    run_expiring_sessions(read_table_stream(spark, root, "session_activity"), out)
    return table(spark, out, "scored", IDLE_DECISIONS)


# ---------------------------------------------------------------- live risk


def update_users(change: Change, logins: DataFrame | None, actions: DataFrame | None, ticks: DataFrame, ticked: bool, rate: float) -> None:
    """Put each user's latest login, latest action and the risk left of it after all ticks so
    far into the table ``users``: those with new rows, or all of them after new ticks."""
    ledger = change.ledger
    login = F.max_by(F.struct("seq", "score", "decision"), "seq")
    new = [
        rows for rows in (
            None if logins is None else logins.groupBy("user_id").agg(login.alias("login")).select(
                "user_id", F.col("login.seq").alias("last_login_seq"), F.col("login.score").alias("last_login_score"),
                F.col("login.decision").alias("last_login_decision")),
            None if actions is None else session_ops.current_risk(actions).drop("last_seq"),
        ) if rows is not None]
    before = ledger.read_keyed("users", ["user_id"], USERS)
    if new:
        fresh = reduce(lambda a, b: a.join(b, "user_id", "full"), new)
        found = before.alias("b").join(fresh.alias("f"), "user_id", "full" if ticked else "right")
        # Scores and times of one kind of row come together, so each is new or old as a whole.
        latest = lambda c: F.coalesce(F.col(f"f.{c}"), F.col(f"b.{c}")) if c in fresh.columns else F.col(f"b.{c}")
        users = found.select("user_id", *[latest(c).alias(c) for c in names(USERS)[2:]])
    elif ticked:
        users = before
    else:
        return
    aged = prof.ticks_after(users, "last_event_time", prof.ticks_by_hour(ticks))
    risk = F.coalesce(prof.decayed(F.col("current_risk_score"), F.coalesce("ticks", F.lit(0)), rate), rules.f32(0.0))
    change.upsert("users", aged.withColumn("live_risk", risk).select(*names(USERS)), ["user_id"])


def run_live_risk(logins: DataFrame, actions: DataFrame, reloads: DataFrame, ticks: DataFrame, files: DataFrame, out: str,
                  policy: ScoringPolicy = STANDARD_POLICY, every: str | None = None, hold_back: int = 0) -> list[StreamingQuery]:
    """Score logins and session actions as they come into ``login_decisions`` and
    ``session_decisions``, and keep one row for each user in the table ``users``, whose risk
    falls at every tick after the user's latest action."""
    active = ReloadedModels(files)

    def step(rows: DataFrame, change: Change, hold: int) -> None:
        active.take(feed(rows, "model_reloads"), change)
        known = change.ledger.read("ticks", SCHEMAS["decay_ticks"])
        new_ticks = feed(rows, "decay_ticks").dropDuplicates(["tick_seq"]).join(known.select("tick_seq"), "tick_seq", "left_anti")
        new_ticks = change.add("ticks", new_ticks.select(*known.columns))
        new = take_rows(change, "logins", feed(rows, "login_attempts"), conform.login_reason, "login_decisions", hold)
        if new is not None:
            new = score_new_logins(new, change, policy, *active.follow(), name="login_decisions")
        acted = take_rows(change, "actions", feed(rows, "session_activity"), conform.session_reason, "session_decisions", hold)
        if acted is not None:
            acted = score_new_actions(acted, change, policy, "session_decisions")
        update_users(change, new, acted, known.unionByName(new_ticks), not new_ticks.isEmpty(), policy.decay_rate)

    feeds = merge_feeds(login_attempts=logins, session_activity=actions, model_reloads=reloads, decay_ticks=ticks)
    return run_batches(feeds, out, step, every, hold_back)


def read_live_risk(spark: SparkSession, out: str) -> DataFrame:
    return Ledger(spark, out).read_keyed("users", ["user_id"], USERS).drop("current_risk_score")


def live_user_risk(spark: SparkSession, root: str) -> DataFrame:
    """One live row per user: decayed risk, latest login and its decision."""
    out = job_dir(spark, "live_user_risk", root)
    streams = [read_table_stream(spark, root, name) for name in ("login_attempts", "session_activity", "model_reloads", "decay_ticks")]
    run_live_risk(*streams, read_table(spark, root, "forest_files"), out)
    return read_live_risk(spark, out)


# ---------------------------------------------------------------- credential stuffing

SOURCES = (
    "source STRING, source_hash BIGINT, first_seq BIGINT, users ARRAY<BIGINT>, flagged_seq BIGINT, flagged_at BIGINT, "
    "later_logins BIGINT"
)
FLAGGED = SOURCES.replace("users ARRAY<BIGINT>, ", "")


def run_stuffing_guard(raw: DataFrame, out: str, accounts: int = 10, every: str | None = None, hold_back: int = 0) -> list[StreamingQuery]:
    """Flag each device and address at the login with which it has tried ``accounts`` accounts.

    The table ``flags`` gets each flag once, as it is raised.  ``sources`` has one row for each
    device and address, with the accounts it tried until it was flagged, so a row stays short."""
    keys = ["source", "source_hash"]
    either = F.inline(F.array(
        F.struct(F.lit("device").alias("source"), F.col("device_hash").alias("source_hash")),
        F.struct(F.lit("ip").alias("source"), F.col("ip_hash").alias("source_hash"))))

    def step(rows: DataFrame, change: Change, hold: int) -> None:
        logins = take_rows(change, "logins", rows, conform.login_reason, "taken", hold)
        if logins is None:
            return
        change.add("taken", logins.select("seq"))
        tried = change.hold("tried", logins.select("seq", "user_id", "timestamp_unix", either))
        prior = change.ledger.read_keyed("sources", keys, SOURCES).join(tried.select(*keys).distinct(), keys, "left_semi")
        before = change.hold("before", prior)
        # The first logins with accounts that are new to an unflagged source, at most ``accounts`` of them.
        first = tried.groupBy(*keys, "user_id").agg(F.min("seq").alias("seq"), F.min_by("timestamp_unix", "seq").alias("at"))
        new = first.join(before.select(*keys, "users", "flagged_seq"), keys, "left").where(
            F.col("flagged_seq").isNull() & ~F.coalesce(F.array_contains("users", F.col("user_id")), F.lit(False)))
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("seq"))
        new = new.withColumn("place", place).where(F.col("place") <= accounts)
        reached = F.col("place") + F.coalesce(F.size("users"), F.lit(0)) == accounts
        found = new.groupBy(*keys).agg(
            F.collect_list("user_id").alias("new_users"),
            F.min(F.when(reached, F.col("seq"))).alias("new_seq"), F.min(F.when(reached, F.col("at"))).alias("new_at"))
        known = tried.groupBy(*keys).agg(F.min("seq").alias("new_first")).join(before, keys, "left").join(found, keys, "left")
        flagged = F.coalesce("flagged_seq", "new_seq")
        none = F.array().cast("array<bigint>")
        sources = change.hold("sources_now", known.select(
            *keys, F.coalesce("first_seq", "new_first").alias("first_seq"),
            F.when(flagged.isNull(), F.concat(F.coalesce("users", none), F.coalesce("new_users", none))).otherwise(none).alias("users"),
            flagged.alias("flagged_seq"), F.coalesce("flagged_at", "new_at").alias("flagged_at"),
            F.coalesce("later_logins", F.lit(0)).cast("long").alias("later_logins"), F.col("new_seq").isNotNull().alias("raised")))
        change.add("flags", sources.where("raised").select(*keys, "first_seq", "flagged_seq", "flagged_at"))
        flags = sources.where("flagged_seq is not null").select(*keys, "flagged_seq")
        later = tried.join(flags, keys).where(F.col("seq") > F.col("flagged_seq")).groupBy(*keys).agg(F.count(F.lit(1)).alias("more"))
        total = (F.col("later_logins") + F.coalesce("more", F.lit(0))).alias("later_logins")
        change.upsert("sources", sources.join(later, keys, "left").select(*names(SOURCES)[:-1], total), keys)

    return run_batches(raw, out, step, every, hold_back)


def stuffing_guard_stream(spark: SparkSession, root: str) -> DataFrame:
    """Devices and addresses that tried ten accounts, and their logins since."""
    out = job_dir(spark, "stuffing_guard_stream", root)
    run_stuffing_guard(read_table_stream(spark, root, "next_logins"), out)
    return Ledger(spark, out).read_keyed("sources", ["source", "source_hash"], SOURCES).where("flagged_seq is not null").select(*names(FLAGGED))


# ---------------------------------------------------------------- requests and messages


def run_request_stream(raw: DataFrame, out: str, capacity: float = 2.0, rate: float = 0.5, every: str | None = None,
                       hold_back: int = 0) -> list[StreamingQuery]:
    """Admit or refuse a stream of API requests into the table ``admissions``."""

    def step(rows: DataFrame, change: Change, hold: int) -> None:
        requests = take_rows(change, "requests", rows, conform.request_reason, "admissions", hold)
        if requests is None:
            return
        prior = known_state(change, "buckets", "bucket_key", BUCKETS, requests)
        admissions = change.add("admissions", ratelimit.admit(requests, capacity, rate, prior=prior))
        change.upsert("buckets", ratelimit.bucket_states(requests, admissions, prior), ["bucket_key"])

    return run_batches(raw, out, step, every, hold_back)


def request_rate_limit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Token-bucket admissions from the request stream with per-key state."""
    out = job_dir(spark, "request_rate_limit_stream", root)
    run_request_stream(read_table_stream(spark, root, "api_requests"), out)
    return table(spark, out, "admissions", ADMISSIONS)


def run_message_stream(raw: DataFrame, out: str, every: str | None = None) -> list[StreamingQuery]:
    """Verdicts of a stream of signed messages in the table ``verdicts``, each ``seq`` once."""

    def step(rows: DataFrame, change: Change, hold: int) -> None:
        # The verdict comes first, so no key or payload is shuffled or kept.
        new = conform.distinct_seq(rows.select("seq", verdict(F.col("hmac_key"), F.col("payload"), F.col("tag")).alias("reason")))
        known = change.ledger.read("verdicts", VERDICTS)
        change.add("verdicts", new.join(known.select("seq"), "seq", "left_anti").select("seq", (F.col("reason") == "valid").alias("valid"), "reason"))

    return run_batches(raw, out, step, every)


def signed_message_check_stream(spark: SparkSession, root: str) -> DataFrame:
    """HMAC verdicts of the message stream, each seq once."""
    out = job_dir(spark, "signed_message_check_stream", root)
    run_message_stream(read_table_stream(spark, root, "signed_messages"), out)
    return table(spark, out, "verdicts", VERDICTS)


# ---------------------------------------------------------------- model files


def run_catalog_stream(files: DataFrame, out: str, every: str | None = None) -> list[StreamingQuery]:
    """Audit each newly arrived model file once, into the table ``catalog``."""

    def step(rows: DataFrame, change: Change, hold: int) -> None:
        change.add("catalog", ff.model_catalog(rows))

    return run_batches(files, out, step, every)


def read_model_stream(spark: SparkSession, folder: str) -> DataFrame:
    """New model files landing in ``folder`` as a stream of file listings.

    Spark's file scans skip zero-length files, so an empty file never appears
    in this stream; audit a file listing (as ``model_catalog_stream`` does)
    to report empty files as too short.
    """
    df = (
        spark.readStream.format("binaryFile")
        .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return df.select("path", F.col("modificationTime").alias("modified_at"), "length", "content")


def model_catalog_stream(spark: SparkSession, root: str) -> DataFrame:
    """Catalog of model files audited as they arrive (here: the file listing table)."""
    out = job_dir(spark, "model_catalog_stream", root)
    run_catalog_stream(read_table_stream(spark, root, "forest_files"), out)
    return Ledger(spark, out).read("catalog")
