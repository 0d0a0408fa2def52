"""Sparse logistic regression on Spark: shard positions, batches, margins, updates and training.

Weights are a sparse table ``(feature, weight)`` where an absent feature weighs 1.0. Training
keeps the starting snapshot (``base``, possibly empty) apart from a small ``changes`` table of
the features touched so far, so a step reads only the weights of its own batch and rewrites only
the touched rows, however large the model is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.learn import (LEARNING_RATE, NUM_FEATURES, SHARD_FILES, TEST_FILE, gradient_scale,
                                     is_valid, reject_reason, shard_of)
from tessera.operators.iterative import StepStore
from tessera.operators.ranking import global_rank
from tessera.session import materialize, ship_package

WEIGHTS_SCHEMA = "feature bigint, weight double"


def valid_examples(examples: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    return examples.where(is_valid(F.col("label"), F.col("index"), F.col("value"), num_features))


def example_rejects(examples: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Invalid examples with their key and first reason: ``(file_no, rec_no, reason)``."""
    reason = reject_reason(F.col("label"), F.col("index"), F.col("value"), num_features)
    return examples.select("file_no", "rec_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def split_examples(examples: DataFrame, shards: Sequence[Sequence[int]] = SHARD_FILES,
                   test_file: int = TEST_FILE) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: examples of the shard files with their ``shard``, and those of the test file."""
    train = examples.withColumn("shard", shard_of(F.col("file_no"), shards)).where(F.col("shard").isNotNull())
    return train, examples.where(F.col("file_no") == test_file)


def shard_positions(examples: DataFrame, shards: Sequence[Sequence[int]] = SHARD_FILES,
                    num_features: int = NUM_FEATURES) -> DataFrame:
    """``file_no, rec_no, shard, pos, shard_size`` of each valid training example.

    ``pos`` counts from 0 by ``(file_no, rec_no)``, which identifies an example. Only these keys are
    sorted and saved; feature lists stay in ``examples`` until :func:`batches` joins the drawn ones.
    Positions come from a parallel range sort, not a per-shard window, so a large shard is not
    funnelled through one task. The shard size table has one row per shard and is broadcast.
    """
    train = valid_examples(examples, num_features).withColumn("shard", shard_of(F.col("file_no"), shards)) \
        .where(F.col("shard").isNotNull()).select("file_no", "rec_no", "shard")
    ranked = global_rank(train, [F.col("file_no").asc(), F.col("rec_no").asc()], rank_col="pos",
                         partition_by=("shard",)).withColumn("pos", F.col("pos") - 1)
    sizes = ranked.groupBy("shard").agg(F.count("*").alias("shard_size"))
    return ranked.join(F.broadcast(sizes), "shard")


def drawn_positions(examples: DataFrame, first: int, last: int, shards: Sequence[Sequence[int]] = SHARD_FILES,
                    num_features: int = NUM_FEATURES) -> DataFrame:
    """The rows of :func:`shard_positions` in those files that draws ``first .. last - 1`` of a shard reach.

    Counting the examples of every file tells where each file begins in its shard, so only the files
    drawn from are sorted. The counts are one row per file.
    """
    train, _test = split_examples(valid_examples(examples, num_features), shards)
    counts = sorted((r.shard, r.file_no, r.n) for r in train.groupBy("shard", "file_no").agg(F.count("*").alias("n")).collect())
    sizes: dict[int, int] = {}
    begins = []
    for shard, file_no, n in counts:
        begins.append((file_no, sizes.get(shard, 0), n, shard))
        sizes[shard] = sizes.get(shard, 0) + n

    def drawn(begin: int, n: int, size: int) -> bool:
        return last - first >= size or (begin - first) % size < last - first or (first - begin) % size < n

    index = [(file_no, begin, sizes[shard]) for file_no, begin, n, shard in begins if last > first and drawn(begin, n, sizes[shard])]
    keys = train.where(F.col("file_no").isin([file_no for file_no, _, _ in index])).select("file_no", "rec_no", "shard")
    ranked = global_rank(keys, [F.col("rec_no").asc()], rank_col="pos", partition_by=("file_no",))
    begin = examples.sparkSession.createDataFrame(index, "file_no int, begin bigint, shard_size bigint")
    return (ranked.join(F.broadcast(begin), "file_no")
            .select("shard", "file_no", "rec_no", (F.col("begin") + F.col("pos") - 1).alias("pos"), "shard_size"))


def shard_sizes(positions: DataFrame) -> DataFrame:
    return positions.groupBy("shard").agg(F.first("shard_size").alias("m"))


def draws(positions: DataFrame, first_step: int, n_steps: int, batch: int) -> DataFrame:
    """``(step, shard, draw, pos)`` for steps ``first_step .. first_step + n_steps - 1``.

    Draw ``k`` of step ``t`` in a shard of ``m`` examples takes position ``(t * batch + k) mod m``.
    The draw numbers come from a parallel ``spark.range``; the shard sizes (one per shard, a
    handful of numbers) are inlined as literals, so no task generates more than its slice.
    """
    spark = positions.sparkSession
    sizes = [(int(r.shard), int(r.m)) for r in shard_sizes(positions).collect() if r.m]
    lo, hi = first_step * batch, (first_step + max(n_steps, 0)) * batch
    schema = "step bigint, shard int, draw bigint, pos bigint"
    if not sizes or hi <= lo:
        return spark.createDataFrame([], schema)
    shards = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(m).cast("bigint").alias("m")) for s, m in sizes])
    g = spark.range(lo, hi).select(F.col("id").alias("g"), F.inline(shards))
    return g.select((F.col("g") / batch).cast("bigint").alias("step"), F.col("shard").cast("int").alias("shard"),
                    (F.col("g") % batch).alias("draw"), (F.col("g") % F.col("m")).alias("pos"))


def batches(positions: DataFrame, examples: DataFrame, first_step: int, n_steps: int, batch: int) -> DataFrame:
    """The drawn examples of every step: ``(step, shard, draw, pos, file_no, rec_no, label, index, value)``."""
    d = draws(positions, first_step, n_steps, batch)
    drawn = d.join(positions.select("shard", "pos", "file_no", "rec_no"), ["shard", "pos"])
    return (drawn.join(examples.select("file_no", "rec_no", "label", "index", "value"), ["file_no", "rec_no"])
            .select("step", "shard", "draw", "pos", "file_no", "rec_no", "label", "index", "value"))


def explode_features(examples: DataFrame, keys: Sequence[str], outer: bool = False) -> DataFrame:
    """One row per feature position: ``(*keys, label, feature, x)``; ``x`` is the value as double."""
    zipped = F.arrays_zip(F.col("index").alias("feature"), F.col("value").alias("x"))
    inline = F.inline_outer(zipped) if outer else F.inline(zipped)
    return (examples.select(*keys, "label", inline)
            .withColumn("x", F.col("x").cast("double")))


def current_weights(features: DataFrame, base: DataFrame | None, changes: DataFrame | None) -> DataFrame:
    """``(feature, weight, in_base)`` for the distinct features of ``features``.

    The weight is the changed one, else the snapshot's, else 1.0; ``in_base`` tells whether the
    snapshot has a row for the feature.
    """
    wanted = features.select("feature").where(F.col("feature").isNotNull()).distinct()
    cols = [F.lit(1.0)]
    in_base = F.lit(False)
    if changes is not None:
        wanted = wanted.join(changes.select("feature", F.col("weight").alias("_changed")), "feature", "left")
        cols.insert(0, F.col("_changed"))
    if base is not None:
        wanted = wanted.join(base.select("feature", F.col("weight").cast("double").alias("_base")), "feature", "left")
        cols.insert(len(cols) - 1, F.col("_base"))
        in_base = F.col("_base").isNotNull()
    return wanted.select("feature", F.coalesce(*cols).alias("weight"), in_base.alias("in_base"))


def margins(examples: DataFrame, keys: Sequence[str], base: DataFrame | None,
            changes: DataFrame | None = None) -> DataFrame:
    """``(*keys, label, margin, n_features, n_unknown)``: sparse dot products with the weights.

    Every example gets a row; an empty one has margin 0. ``n_unknown`` counts positions whose
    feature has no row in ``base``. Feature positions join the weight tables directly, so the
    examples are read once; hot features are left to the runtime broadcast or skew split.
    """
    feats = explode_features(examples, keys, outer=True)
    cols = [F.lit(1.0)]
    if changes is not None:
        feats = feats.join(changes.select("feature", F.col("weight").alias("_changed")), "feature", "left")
        cols.insert(0, F.col("_changed"))
    if base is not None:
        feats = feats.join(base.select("feature", F.col("weight").cast("double").alias("_base")), "feature", "left")
        cols.insert(len(cols) - 1, F.col("_base"))
        unknown = F.col("feature").isNotNull() & F.col("_base").isNull()
    else:
        unknown = F.col("feature").isNotNull()
    weight = F.when(F.col("feature").isNotNull(), F.coalesce(*cols))
    return (feats.groupBy(*keys, "label")
            .agg(F.coalesce(F.sum(weight * F.col("x")), F.lit(0.0)).alias("margin"),
                 F.count("feature").alias("n_features"),
                 F.count_if(unknown).alias("n_unknown")))


def predictions(scored: DataFrame) -> DataFrame:
    """Add ``prediction = sign(margin)`` (0 for a zero margin) and ``is_error = label != prediction``."""
    pred = F.signum("margin").cast("bigint")
    return scored.withColumn("prediction", pred).withColumn("is_error", F.col("label") != pred)


def step_updates(batch: DataFrame, base: DataFrame | None, changes: DataFrame | None,
                 lr: float = LEARNING_RATE, keys: Sequence[str] = ("shard", "draw"),
                 weights: DataFrame | None = None) -> DataFrame:
    """``(*keys, feature, delta, margin)``: each drawn example's summed contributions per feature.

    All margins use the weights before the step. Repeated ids within an example accumulate.
    """
    feats = explode_features(batch, keys)
    if weights is None:
        weights = current_weights(feats, base, changes)
    with_w = feats.join(weights.select("feature", "weight"), "feature", "left")
    z = with_w.groupBy(*keys).agg(F.sum(F.col("weight") * F.col("x")).alias("margin"))
    contrib = feats.join(z, list(keys)).withColumn("c", gradient_scale(F.col("label"), F.col("margin"), lr) * F.col("x"))
    return contrib.groupBy(*keys, "feature").agg(F.sum("c").alias("delta"), F.first("margin").alias("margin"))


def sum_updates(updates: DataFrame) -> DataFrame:
    """Sum sparse updates ``(feature, delta)`` by feature."""
    return updates.groupBy("feature").agg(F.sum("delta").alias("delta"))


def apply_deltas(deltas: DataFrame, base: DataFrame | None, changes: DataFrame | None,
                 weights: DataFrame | None = None) -> DataFrame:
    """New ``changes``: touched features get their current weight plus the summed delta.

    ``weights`` may carry the current weights of the touched features already looked up.
    """
    summed = sum_updates(deltas)
    if weights is None:
        weights = current_weights(summed, base, changes)
    touched = (weights.select("feature", "weight").join(summed, "feature")
               .select("feature", (F.col("weight") + F.col("delta")).alias("weight")))
    if changes is None:
        return touched
    return (changes.join(touched.withColumnRenamed("weight", "_new"), "feature", "full")
            .select("feature", F.coalesce("_new", "weight").alias("weight")))


def sync_step(batch: DataFrame, base: DataFrame | None, changes: DataFrame | None,
              lr: float = LEARNING_RATE) -> DataFrame:
    """One synchronous step: the new ``changes`` table after applying the batch's summed updates.

    ``changes`` is referenced once: a full join with the batch's feature positions, a window
    per drawn example for its margin and one aggregation per feature give the new table, so a
    chain of steps grows its plan linearly and needs its lineage cut only now and then.
    """
    feats = explode_features(batch, ("shard", "draw"))
    if base is not None:
        feats = feats.join(base.select("feature", F.col("weight").cast("double").alias("_base")), "feature", "left")
    else:
        feats = feats.withColumn("_base", F.lit(None).cast("double"))
    if changes is None:
        joined = feats.withColumn("_changed", F.lit(None).cast("double"))
    else:
        joined = changes.select("feature", F.col("weight").alias("_changed")).join(feats, "feature", "full")
    current = F.coalesce("_changed", "_base", F.lit(1.0))
    # Rows of untouched features form one-row windows of their own instead of one big null group.
    example = Window.partitionBy("shard", "draw", F.when(F.col("draw").isNull(), F.col("feature")))
    margin = F.sum(current * F.col("x")).over(example)
    contrib = F.when(F.col("draw").isNotNull(), gradient_scale(F.col("label"), margin, lr) * F.col("x"))
    return (joined.select("feature", current.alias("_w"), contrib.alias("_c"))
            .groupBy("feature")
            .agg((F.max("_w") + F.coalesce(F.sum("_c"), F.lit(0.0))).alias("weight")))


def merge_weights(base: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The full sparse model: snapshot rows with changes applied, plus new features."""
    if base is None:
        return changes
    b = base.select("feature", F.col("weight").cast("double").alias("_base"))
    return (b.join(changes, "feature", "full")
            .select("feature", F.coalesce("weight", "_base").alias("weight")))


@dataclass
class SyncState:
    step: int
    changes: DataFrame | None


def _empty_changes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], WEIGHTS_SCHEMA)


def flat_features(examples: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature positions of ``examples``: the row that each belongs to, its feature and its value."""
    index, value = examples.column("index").combine_chunks(), examples.column("value").combine_chunks()
    row = np.repeat(np.arange(len(index)), index.value_lengths().to_numpy())
    return row, index.flatten().to_numpy(), value.flatten().to_numpy(zero_copy_only=False).astype(np.float64)


def _local_steps(lr: float):
    """One shard's sequential steps on its own copy of the weights.

    Takes the shard's examples of a round and the shared weight of every feature in them; the result holds
    every feature's shared weight and its change.
    """
    def run(batch: pa.Table, weights: pa.Table) -> pa.Table:
        batch = batch.sort_by("draw")
        row, feature, x = flat_features(batch)
        order = np.argsort(weights.column("feature").to_numpy())
        features, shared = weights.column("feature").to_numpy()[order], weights.column("weight").to_numpy()[order]
        column = np.searchsorted(features, feature)
        copy = shared.copy()
        draw = batch.column("draw").to_numpy()[row]
        begins = np.flatnonzero(np.diff(draw, prepend=-1))
        example = np.cumsum(np.diff(draw, prepend=-1) != 0) - 1
        places = np.sort(example * len(features) + column)
        repeats = set((places[1:][np.diff(places) == 0] // max(len(features), 1)).tolist())
        labels = batch.column("label").to_numpy()[row[begins]].tolist()
        ends = [*begins[1:].tolist(), len(row)]
        for number, (begin, end, y) in enumerate(zip(begins.tolist(), ends, labels)):
            at, values = column[begin:end], x[begin:end]
            known = copy[at]
            scale = lr * y / (1.0 + math.exp(min(max(y * float(known @ values), -700.0), 700.0)))
            if number in repeats:
                np.add.at(copy, at, scale * values)
            else:
                copy[at] = known + scale * values
        return pa.table({"feature": pa.array(features, pa.int64()), "weight": pa.array(shared, pa.float64()),
                         "delta": pa.array(copy - shared, pa.float64())})

    return run


def local_round(batch: DataFrame, base: DataFrame | None, changes: DataFrame | None,
                lr: float = LEARNING_RATE) -> DataFrame:
    """One round of local steps: the new ``changes`` after adding up what every shard changed.

    A shard's steps depend on each other, so they run in one task, which holds the examples of one
    round only; the shards run in parallel. Examples travel whole, and each shard gets the weight of a feature once.
    """
    ship_package(batch.sparkSession)
    used = batch.select("shard", F.explode("index").alias("feature")).distinct()
    weights = used.join(current_weights(used, base, changes).select("feature", "weight"), "feature").toDF("feature", "of", "weight")
    examples = batch.select("shard", "draw", "label", "index", "value").where(F.size("index") > 0)
    moved = examples.groupBy("shard").cogroup(weights.groupBy("of")).applyInArrow(
        _local_steps(lr), "feature bigint, weight double, delta double")
    touched = moved.groupBy("feature").agg((F.max("weight") + F.sum("delta")).alias("weight"))
    return touched if changes is None else merge_weights(changes, touched)


def _train(positions: DataFrame, examples: DataFrame, first: int, count: int, draws_per_step: int,
           advance: Callable[[DataFrame, DataFrame | None], DataFrame], save_every: int, store: StepStore | None = None,
           stops: Sequence[int] = (), on_stop: Callable[[int, DataFrame], None] | None = None) -> SyncState:
    """Apply ``advance(batch, changes)`` to the batches of steps ``first .. first + count - 1`` in turn.

    The draws of all steps are joined to their examples once and saved in step order, so a step
    reads only its own part. Changed weights are written out every ``save_every`` steps.
    """
    start, end, changes = first, first + count, None
    if store is not None:
        saved = store.latest_step()
        if saved is not None and first < saved <= end:
            start, changes = saved, store.load(saved)
    if start < end:
        drawn = materialize(batches(positions, examples, start, end - start, draws_per_step).orderBy("step"), "batches")
    for step in range(start, end):
        changes = advance(drawn.where(F.col("step") == step), changes)
        done = step + 1
        due = done % save_every == 0 or done == end
        if store is not None and due:
            changes = store.save(changes, done)
        elif due or done in stops:
            changes = materialize(changes, "weights")
        if on_stop is not None and done in stops:
            on_stop(step, changes)
    return SyncState(end, _empty_changes(positions.sparkSession) if changes is None else changes)


def train_sync(positions: DataFrame, examples: DataFrame, steps: int, batch: int = 1, lr: float = LEARNING_RATE,
               base: DataFrame | None = None, first_step: int = 0, store: StepStore | None = None,
               save_every: int = 10, evaluate_after: Sequence[int] = (), on_step=None) -> SyncState:
    """Synchronous SGD: each step draws ``batch`` examples from every shard and applies the summed updates.

    All margins of a step use the weights before it, so a step is one distributed plan however
    large the batch is. With a ``store``, the changed weights are saved there under the step number
    every ``save_every`` steps, and a rerun resumes from them. ``on_step(i, changes)`` is called
    after each update ``i`` listed in ``evaluate_after``.
    """
    return _train(positions, examples, first_step, steps, batch, lambda rows, changes: sync_step(rows, base, changes, lr),
                  save_every, store, {i + 1 for i in evaluate_after}, on_step)


def train_local(positions: DataFrame, examples: DataFrame, rounds: int, local_steps: int, lr: float = LEARNING_RATE,
                base: DataFrame | None = None, evaluate_after: Sequence[int] = (), on_round=None) -> SyncState:
    """Local-step SGD: per round every shard runs ``local_steps`` sequential updates on its own
    copy of the shared weights, then the copies' changes are summed into the shared weights.

    Round ``r`` gives shard draw ``j`` position ``(r * local_steps + j) mod m``. ``local_steps = 1``
    is synchronous SGD with one example per shard. ``on_round(r, changes)`` is called after each
    round listed in ``evaluate_after``.
    """
    return _train(positions, examples, 0, rounds, local_steps, lambda rows, changes: local_round(rows, base, changes, lr),
                  1, None, {r + 1 for r in evaluate_after}, on_round)


def heldout_positions(examples: DataFrame, test_file: int = TEST_FILE, num_features: int = NUM_FEATURES) -> DataFrame:
    """Valid rows of the test file with ``pos`` by ``rec_no`` (from 0)."""
    test = valid_examples(examples.where(F.col("file_no") == test_file), num_features)
    return global_rank(test, [F.col("rec_no").asc()], rank_col="pos").withColumn("pos", F.col("pos") - 1)


def window_errors(test: DataFrame, m: int, offset: int, n: int, base: DataFrame | None,
                  changes: DataFrame | None) -> DataFrame:
    """``(n, n_errors)`` over the ``n`` test examples starting at ``offset`` in a wrapping sequence.

    Each example's error flag is weighted by how often the window covers it, so a window longer
    than the test set needs no repeated rows.
    """
    full, rest = divmod(n, m) if m > 0 else (0, 0)
    start = offset % m if m > 0 else 0
    covered = F.lit(full) + F.when(((F.col("pos") - F.lit(start) + F.lit(m)) % F.lit(m)) < F.lit(rest), 1).otherwise(0)
    scored = predictions(margins(test.where(covered > 0), ["pos"], base, changes))
    return scored.agg(F.lit(n).cast("bigint").alias("n"),
                      F.coalesce(F.sum(F.when(F.col("is_error"), covered).otherwise(0)), F.lit(0))
                      .cast("bigint").alias("n_errors"))


def schedule(total: int, start: int, small_every: int, full_every: int) -> list[tuple[int, str]]:
    """Evaluation points ``(iteration, kind)``: full on multiples of ``full_every``, else small."""
    points = []
    for i in range(max(start, 0), total):
        if full_every > 0 and i % full_every == 0:
            points.append((i, "full"))
        elif small_every > 0 and i % small_every == 0:
            points.append((i, "small"))
    return points


def _chunk_trainer(iterations: int, lr: float, l2: float):
    """Full-batch AdaGrad on one chunk of examples, from the chunk's starting weights.

    Takes the chunk's examples and the weights ``(feature, weight)`` of their features, 1.0 where there is none;
    output is the chunk's trained weight of every feature it saw.
    """
    def run(examples: pa.Table, weights: pa.Table | None = None) -> pa.Table:
        chunk = examples.column("chunk")[0].as_py()
        place, feature, x = flat_features(examples)
        ex_ids, row = np.unique(examples.column("ex").to_numpy()[place], return_inverse=True)
        feats, col = np.unique(feature, return_inverse=True)
        y = np.zeros(len(ex_ids))
        y[row] = examples.column("label").to_numpy()[place]
        w = np.ones(len(feats))
        if weights is not None:
            w[np.searchsorted(feats, weights.column("feature").to_numpy())] = weights.column("weight").to_numpy()
        grad_sq = np.full(len(feats), 1e-8)
        n = len(ex_ids)
        for _ in range(iterations):
            z = np.bincount(row, weights=w[col] * x, minlength=n)
            s = y / (1.0 + np.exp(np.clip(y * z, -700.0, 700.0)))
            g = np.bincount(col, weights=s[row] * x, minlength=len(feats)) / n - l2 * w
            grad_sq += g * g
            w += lr * g / np.sqrt(grad_sq)
        return pa.table({"chunk": pa.array([chunk] * len(feats), pa.int64()), "feature": pa.array(feats, pa.int64()),
                         "weight": pa.array(w, pa.float64())})

    return run


def train_averaged(train: DataFrame, rounds: int = 3, chunk_size: int = 30000, iterations: int = 150,
                   lr: float = 0.5, l2: float = 1e-4, seed: int = 7) -> DataFrame:
    """Iterative parameter mixing: train bounded chunks in parallel, average, repeat.

    Valid training examples are hashed into ``ceil(n / chunk_size)`` chunks, so the number of
    parallel tasks grows with the data and no task holds more than about ``chunk_size``
    examples. Each round, every chunk runs ``iterations`` full-batch AdaGrad steps (L2 towards
    0) from the current weights; a feature's new weight is the mean over the chunks that saw it.
    Examples travel whole, and each chunk gets the weight of a feature once.
    Returns ``(feature, weight)`` for every feature in the training data.
    """
    ship_package(train.sparkSession)
    n = train.count()
    chunks = max(1, -(-n // chunk_size))
    examples = train.where(F.size("index") > 0).select(
        F.pmod(F.xxhash64("file_no", "rec_no", F.lit(seed)), F.lit(chunks)).cast("bigint").alias("chunk"),
        F.xxhash64("file_no", "rec_no").alias("ex"), "label", "index", "value").groupBy("chunk")
    schema = f"chunk bigint, {WEIGHTS_SCHEMA}"
    fn = _chunk_trainer(iterations, lr, l2)
    trained = examples.applyInArrow(lambda part: fn(part), schema)
    for left in reversed(range(max(rounds, 1))):
        trained = materialize(trained, "trained")
        weights = materialize(trained.groupBy("feature").agg(F.avg("weight").alias("weight")), "averaged")
        if left:
            known = trained.select("chunk", "feature").join(weights, "feature").groupBy("chunk")
            trained = examples.cogroup(known).applyInArrow(lambda part, start: fn(part, start), schema)
    return weights
