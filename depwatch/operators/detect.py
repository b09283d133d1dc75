"""Detection of new completed transactions per address.

The detector keeps, per address, the set ``S`` of transaction ids it emitted
last.  For each batch of that address's completed replies::

    N = distinct ids of the batch that are not in S   (null is an ordinary id)
    N not empty  -> emit N, S := N
    N empty      -> emit nothing, S unchanged

``S`` is *replaced*, not accumulated, so an old id is reported again once a
different id was reported in between.  Optional expiry empties ``S`` before a
batch that starts at or after the address's deadline:

* ``"none"``: no deadline.
* ``"idle"``: every batch with completed replies sets the deadline to its start
  plus the timeout, so state is forgotten after that long without replies.
* ``"cancel_on_repeat"``: an emission sets the deadline, a batch with only
  known ids clears it.

Batch replay plan (what Spark runs):

1. ``earliest_per_batch``: one row per (address, batch, id), the earliest by
   (timestamp, partition, offset).  Keyed on all three columns, so a busy
   address is spread over many tasks and repeated polls collapse map-side.
2. The reduced rows are hash-partitioned by address once; batches are then
   gathered per address and folded in time order with the SQL ``aggregate``
   higher-order function.  A fold holds one address's batches, which are
   bounded by the replayed time span, not by how often the address is polled.
   Long histories can be replayed range by range, passing each range's final
   state as ``initial_state`` of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("timestamp", "partition", "offset")
EXPIRY_MODES = ("none", "idle", "cancel_on_repeat")


def earliest_per_batch(rows: DataFrame, payload: tuple[str, ...], key: str = "address",
                       id_col: str = "transaction", batch_col: str = "batch_start") -> DataFrame:
    """One row per (key, batch, id): the earliest row's order columns and payload in struct ``first``."""
    first = F.min(F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in payload if c not in ORDER]))
    return rows.groupBy(key, batch_col, id_col).agg(first.alias("first"))


def _batches_per_key(earliest: DataFrame, key: str, id_col: str, batch_col: str) -> DataFrame:
    per_batch = (
        earliest.repartition(key)
        .groupBy(key, batch_col)
        .agg(F.collect_list(F.struct(F.col(batch_col), F.col(id_col), F.col("first"))).alias("items"))
    )
    return per_batch.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(batch_col).alias("start"), F.col("items")))).alias("batches")
    )


def fold_batches(batches: DataFrame, expiry: str | Column = "none", timeout_minutes: int = 60,
                 initial_ids: Column | None = None, initial_deadline: Column | None = None,
                 id_col: str = "transaction") -> DataFrame:
    """Run the detector over column ``batches`` (sorted ``array<struct<start, items>>``).

    ``expiry`` is one mode, or a column that names each row's mode.
    Adds ``emitted`` (the emitted items in order), ``ids`` (final state),
    ``deadline``, ``last_emit``, ``emissions`` and ``last_batch``.
    """
    if isinstance(expiry, str) and expiry not in EXPIRY_MODES:
        raise ValueError(f"expiry must be one of {EXPIRY_MODES}, got {expiry!r}")
    mode = F.lit(expiry) if isinstance(expiry, str) else expiry
    start_type = batches.schema["batches"].dataType.elementType["start"].dataType
    timeout = F.expr(f"INTERVAL {int(timeout_minutes)} MINUTES")
    no_ids = F.array().cast("array<string>")
    no_time = F.lit(None).cast(start_type)
    no_items = F.filter(F.col("batches")[0]["items"], lambda x: F.lit(False))
    start = F.struct(
        (F.coalesce(initial_ids, no_ids) if initial_ids is not None else no_ids).alias("ids"),
        (initial_deadline if initial_deadline is not None else no_time).alias("deadline"),
        no_time.alias("last_emit"),
        F.lit(0).cast("long").alias("emissions"),
        no_items.alias("emitted"),
    )

    def step(acc: Column, batch: Column) -> Column:
        expired = acc["deadline"].isNotNull() & (batch["start"] >= acc["deadline"])
        known = F.when(expired, no_ids).otherwise(acc["ids"])
        fresh = F.filter(batch["items"],
                         lambda item: ~F.exists(known, lambda seen: seen.eqNullSafe(item[id_col])))
        has_new = F.size(fresh) > F.lit(0)
        deadline = F.when((mode == "idle") | ((mode == "cancel_on_repeat") & has_new), batch["start"] + timeout).otherwise(no_time)
        return F.struct(
            F.when(has_new, F.transform(fresh, lambda item: item[id_col])).otherwise(known).alias("ids"),
            deadline.alias("deadline"),
            F.when(has_new, batch["start"]).otherwise(acc["last_emit"]).alias("last_emit"),
            (acc["emissions"] + F.when(has_new, F.lit(1)).otherwise(F.lit(0))).alias("emissions"),
            F.when(has_new, F.concat(acc["emitted"], fresh)).otherwise(acc["emitted"]).alias("emitted"),
        )

    state = F.aggregate(F.col("batches"), start, step)
    return batches.withColumn("_state", state).select(
        "*",
        F.col("_state.emitted").alias("emitted"),
        F.col("_state.ids").alias("ids"),
        F.col("_state.deadline").alias("deadline"),
        F.col("_state.last_emit").alias("last_emit"),
        F.col("_state.emissions").alias("emissions"),
        F.element_at(F.col("batches"), -1)["start"].alias("last_batch"),
    ).drop("_state")


def detect(rows: DataFrame, payload: tuple[str, ...] = (), expiry: str = "none", timeout_minutes: int = 60,
           initial_state: DataFrame | None = None, key: str = "address", id_col: str = "transaction",
           batch_col: str = "batch_start") -> DataFrame:
    """Fold every key's batches; one row per key with the emitted items and the final state.

    ``rows`` needs ``key``, ``id_col``, ``batch_col``, the order columns and
    ``payload``.  ``initial_state`` (optional) has ``address``,
    ``latest_ids`` and ``expires_at``: ids are de-duplicated and dropped when
    the key's first batch starts at or after a non-null ``expires_at``.
    """
    earliest = earliest_per_batch(rows, payload, key, id_col, batch_col)
    batches = _batches_per_key(earliest, key, id_col, batch_col)
    if initial_state is None:
        return fold_batches(batches, expiry, timeout_minutes, id_col=id_col)
    saved = initial_state.select(
        F.col("address").alias("_saved_key"),
        F.array_distinct(F.col("latest_ids")).alias("_saved_ids"),
        F.col("expires_at").alias("_saved_deadline"),
    )
    joined = batches.join(saved, batches[key].eqNullSafe(saved["_saved_key"]), "left")
    folded = fold_batches(joined, expiry, timeout_minutes, initial_ids=F.col("_saved_ids"),
                          initial_deadline=F.col("_saved_deadline"), id_col=id_col)
    return folded


def detect_onwards(earliest: DataFrame, state: DataFrame | None, expiry: str = "none", timeout_minutes: int = 60) -> DataFrame:
    """Fold one stretch of time: ``address``, ``emitted``, ``latest_ids`` and ``expires_at``, also of quiet addresses.

    ``earliest`` comes from ``earliest_per_batch``, ``state`` from the stretch before.
    """
    batches = _batches_per_key(earliest, "address", "transaction", "batch_start")
    if state is None:
        folded = fold_batches(batches, expiry, timeout_minutes)
        return folded.select("address", "emitted", F.col("ids").alias("latest_ids"), F.col("deadline").alias("expires_at"))
    saved = state.select(F.col("address").alias("_address"), F.col("latest_ids").alias("_ids"), F.col("expires_at").alias("_deadline"))
    joined = batches.join(saved, batches["address"].eqNullSafe(saved["_address"]), "full_outer")
    folded = fold_batches(joined, expiry, timeout_minutes, F.col("_ids"), F.col("_deadline"))
    quiet = F.col("batches").isNull()
    pick = lambda old, new: F.when(quiet, F.col(old)).otherwise(F.col(new))
    return folded.select(pick("_address", "address").alias("address"), "emitted", pick("_ids", "ids").alias("latest_ids"),
                         pick("_deadline", "deadline").alias("expires_at"))


def state_lifetimes(batches: DataFrame, expiry: str = "none", timeout_minutes: int = 60) -> DataFrame:
    """(address, ids, since, until, expired): how long each state was held; ``until`` is null if it still is.

    ``batches`` has ``address``, ``batch_start`` and ``ids``, the number of ids that the
    batch emitted.  A state lasts from one emission to the next, or to its deadline (``expired``).
    """
    # An address has at most one row for each batch, however busy it is; all steps share one shuffle by address.
    in_order = lambda column: Window.partitionBy("address").orderBy(column)
    begun = F.count_if(F.col("ids") > 0).over(in_order("batch_start"))
    states = (batches.withColumn("state", begun).groupBy("address", "state")
              .agg(F.min("batch_start").alias("since"), F.max("batch_start").alias("last"), F.max("ids").alias("ids"))
              .withColumn("next_since", F.lead("since").over(in_order("since"))))
    timeout = F.expr(f"INTERVAL {int(timeout_minutes)} MINUTES")
    deadline = {"none": F.lit(None).cast("timestamp"), "idle": F.col("last") + timeout,
                # A batch of known ids cancels the deadline.
                "cancel_on_repeat": F.when(F.col("last") == F.col("since"), F.col("since") + timeout)}[expiry]
    expired = deadline.isNotNull() & (F.col("next_since").isNull() | (deadline <= F.col("next_since")))
    return states.select("address", "ids", "since", F.least("next_since", deadline).alias("until"), expired.alias("expired"))


def emitted_rows(folded: DataFrame, key: str = "address") -> DataFrame:
    """One row per emitted id: key, batch_start, id and the earliest row's fields (struct ``first``)."""
    return folded.select(key, F.explode("emitted").alias("e")).select(key, "e.*")


def first_sightings(rows: DataFrame, payload: tuple[str, ...] = (), key: str = "address",
                    id_col: str = "transaction", batch_col: str = "batch_start") -> DataFrame:
    """Each (key, id) once, at its earliest row: the detector that remembers every id ever seen."""
    first = F.min(F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in payload if c not in ORDER]))
    return rows.groupBy(key, id_col).agg(F.min(batch_col).alias(batch_col), first.alias("first"))


def exclude_known(rows: DataFrame, known: DataFrame, key: str = "address", id_col: str = "transaction") -> DataFrame:
    """Drop rows whose id is in their key's known ids (``known`` has ``address`` and ``latest_ids``).

    The known ids are exploded to (address, id) pairs and removed with a
    null-safe anti-join, so neither side is gathered per key.
    """
    pairs = known.select(F.col("address").alias("_k"), F.explode("latest_ids").alias("_id")).distinct()
    cond = rows[key].eqNullSafe(pairs["_k"]) & rows[id_col].eqNullSafe(pairs["_id"])
    return rows.join(pairs, cond, "left_anti")


def detect_by_range(rows: DataFrame, output: str, payload: tuple[str, ...] = (), expiry: str | tuple[str, ...] = "none",
                    timeout_minutes: int = 60, initial_state: DataFrame | None = None,
                    range_minutes: int = 24 * 60, key: str = "address", id_col: str = "transaction",
                    batch_col: str = "batch_start", span: tuple[int, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """The detector over a long history, one time range at a time.

    Rows are first reduced to the earliest row per (key, batch, id) and
    stored once.  Each range of ``range_minutes`` is then folded starting from
    the state the previous range left (ids emitted last and deadline), so a
    fold holds one range of an address's batches however long the history.
    ``batch_col`` is a timestamp.  Emitted rows of each range are written
    under ``output``; returns
    (emitted rows, final state with ``address``, ``latest_ids``, ``expires_at``).
    The result equals a single fold over the whole history.

    Several ``expiry`` modes are folded from the same batches; both results then
    have a column ``expiry``.  Rows that are reduced (as ``earliest_per_batch``
    does) and stored already come with their ``span``, the first and last
    ``batch_col`` in microseconds, and are not reduced again.
    """
    spark = rows.sparkSession
    modes = F.explode(F.array(*map(F.lit, [expiry] if isinstance(expiry, str) else expiry)))
    without = ["expiry"] if isinstance(expiry, str) else []
    micros = F.unix_micros(F.col(batch_col))
    if span is None:
        rows = earliest_per_batch(rows, payload, key, id_col, batch_col).checkpoint()
        span = rows.agg(F.min(micros), F.max(micros)).first()
    start, last = span
    state = None if initial_state is None else initial_state.select(F.col("address").alias(key), modes.alias("expiry"), "latest_ids", "expires_at")
    if start is None:
        nothing = spark.createDataFrame([], f"{key} string, expiry string, latest_ids array<string>, expires_at timestamp")
        return spark.createDataFrame([], f"{key} string"), (nothing if state is None else state).drop(*without)
    width, index = int(range_minutes) * 60 * 1_000_000, 0
    while start <= last:
        batches = _batches_per_key(rows.where((micros >= F.lit(start)) & (micros < F.lit(start + width))), key, id_col, batch_col)
        ids = deadline = None
        if state is not None:
            state = state.checkpoint()
            left = F.struct("expiry", F.struct(F.array_distinct("latest_ids").alias("ids"), F.col("expires_at").alias("deadline")))
            saved = state.groupBy(F.col(key).alias("_saved_key")).agg(F.map_from_entries(F.collect_list(left)).alias("_saved"))
            batches = batches.join(saved, batches[key].eqNullSafe(saved["_saved_key"]), "left")
            ids, deadline = (F.col("_saved")[F.col("expiry")][c] for c in ("ids", "deadline"))
        folded = fold_batches(batches.withColumn("expiry", modes), F.col("expiry"), timeout_minutes, ids, deadline, id_col) \
            .select(key, "expiry", "emitted", F.col("ids").alias("latest_ids"), F.col("deadline").alias("expires_at")).checkpoint()
        folded.select(key, "expiry", F.explode("emitted").alias("e")).select(key, "expiry", "e.*") \
            .write.mode("overwrite").parquet(f"{output}/range={index}")
        moved = folded.drop("emitted")
        if state is not None:
            touched = moved.select(F.col(key).alias("_k"))
            moved = state.join(touched, state[key].eqNullSafe(touched["_k"]), "left_anti").unionByName(moved)
        state, start, index = moved, start + width, index + 1
    return spark.read.parquet(output).drop("range", *without), state.drop(*without)
