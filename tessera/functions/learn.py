"""Column expressions for sparse labelled examples: validity, shards and the logistic link."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the feature id space of the click model; valid ids are 0 .. NUM_FEATURES - 1.
NUM_FEATURES = 33762578
# Training shards as lists of record file numbers, and the held-out test file.
SHARD_FILES = ((0, 1, 2, 3, 4), (5, 6, 7, 8, 9), (10, 11, 12, 13, 14), (15, 16, 17, 18, 19), (20, 21))
TEST_FILE = 22
LEARNING_RATE = 0.01


def ids_in_range(index: Column, num_features: int = NUM_FEATURES) -> Column:
    return F.forall(index, lambda x: (x >= 0) & (x < num_features))


def is_usable(index: Column, value: Column, num_features: int = NUM_FEATURES) -> Column:
    """Equal-length ``index`` and ``value`` with every id in range (the label is not checked)."""
    return (F.size(index) == F.size(value)) & ids_in_range(index, num_features)


def is_valid(label: Column, index: Column, value: Column, num_features: int = NUM_FEATURES) -> Column:
    """A trainable example: label 1 or -1, equal lengths, every id in range."""
    return F.coalesce(label.isin(1, -1), F.lit(False)) & is_usable(index, value, num_features)


def reject_reason(label: Column, index: Column, value: Column, num_features: int = NUM_FEATURES) -> Column:
    """The first reason an example cannot be trained on, or null for a valid one."""
    return (F.when(label.isNull(), F.lit("null_label"))
            .when(~label.isin(1, -1), F.lit("bad_label"))
            .when(F.size(index) != F.size(value), F.lit("length_mismatch"))
            .when(~ids_in_range(index, num_features), F.lit("bad_id")))


def shard_of(file_no: Column, shards: Sequence[Sequence[int]] = SHARD_FILES) -> Column:
    """Shard number of a record file, or null for files outside every shard."""
    expr = None
    for number, files in enumerate(shards):
        cond = file_no.isin(*files)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr.cast("int")


def sigmoid(z: Column) -> Column:
    """``1 / (1 + exp(-z))``; an overflowing ``exp`` gives 0 or 1 instead of an error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def gradient_scale(label: Column, margin: Column, lr: float = LEARNING_RATE) -> Column:
    """``lr * y * (1 - sigmoid(y * z))``, the factor multiplying each feature value in an update."""
    t = label.cast("double") * margin
    return F.lit(lr) * label.cast("double") * (F.lit(1.0) - sigmoid(t))
