"""Finds hard negatives: rows of another label that score almost as high as a positive.

A positive takes negatives from its own score down to a share of it, so that the
windows of an anchor's positives overlap. Their upper limits cut the scores into
slots that don't. One pass over all vectors keeps the best few negatives of each slot,
first in each task and then over all tasks. The slots from a positive's own one down
hold all that it may need, so that every window is read from one short list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseflow.llm.blocks import highest, matrices, meet, row_key
from leaseflow.session import write_scratch

ANCHOR = ["anchor_id", "row"]
#: Anchors whose scores are computed at once.
SCORED_ANCHORS = 128
FOUND = "anchor_id long, row long, slot int, vec_id long, score long"


def _scored(shard: pa.Table, block: pa.Table):
    """Each anchor's number in the block, with the ids, labels and scores of the others."""
    numbered = block.append_column("number", pa.array(np.arange(len(block))))
    for rows, vectors, anchors, own in matrices(shard, numbered):
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        numbers, anchor_ids, anchor_labels = (anchors[c].to_numpy() for c in ("number", "anchor_id", "label"))
        for start in range(0, len(own), SCORED_ANCHORS):
            scores = (own[start : start + SCORED_ANCHORS] @ vectors.T).astype(np.int64)
            for k, row in enumerate(scores, start):
                other = ids != anchor_ids[k]
                yield numbers[k], ids, other & (labels == anchor_labels[k]), other & (labels != anchor_labels[k]), row


def _found(block: pa.Table, rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.Table:
    """A table from (anchor's number, slot, ids, scores)."""
    sizes = [len(ids) for _, _, ids, _ in rows]
    number, slot = (np.repeat(np.array([r[k] for r in rows], np.int64), sizes) for k in (0, 1))
    ids, scores = (np.concatenate([np.zeros(0, np.int64), *(r[k] for r in rows)]) for k in (2, 3))
    keys = {c: block[c].take(pa.array(number)) for c in ANCHOR}
    return pa.table(keys | {"slot": pa.array(slot, pa.int32()), "vec_id": pa.array(ids), "score": pa.array(scores)})


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each slot."""
    order = Window.partitionBy(*ANCHOR, "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Each anchor's positives, and the best negatives of each.

    Both tables have vec_id (long), label and vector (whole numbers as double, whose
    products are exact below 2^53). A score is the inner product with the anchor;
    higher ones come first, ties by smaller vec_id. An anchor's positives are its
    first ``positives`` other rows of the same label. A positive's negatives are the
    first ``negatives`` rows of other labels with ``percent`` to 100 % of its score.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; positives without negatives give no rows.

    Rows without a label take no part, nor do rows equal in all columns more than once.
    Different rows that share a vec_id all take part, but not with each other. Vectors
    of different lengths have no score. Empty tables give no rows.
    """
    columns = ["vec_id", "label", "vector"]
    vectors, anchors = (
        write_scratch(df.where("label is not null").select(*columns, row_key(*columns)).dropDuplicates(["vec_id", "row"]), purpose)
        for df, purpose in ((vectors, "vectors"), (anchors, "anchors"))
    )
    anchors = anchors.withColumnRenamed("vec_id", "anchor_id")

    def alike(shard: pa.Table, block: pa.Table) -> pa.Table:
        rows = []
        for number, ids, same, _, scores in _scored(shard, block):
            own, own_scores = ids[same], scores[same]
            best = highest(own_scores, own, positives)
            rows.append((number, 0, own[best], own_scores[best]))
        return _found(block, rows)

    def unlike(shard: pa.Table, block: pa.Table) -> pa.Table:
        rows, limits_of = [], block["limits"].to_pylist()
        for number, ids, _, other, scores in _scored(shard, block):
            limits = np.array(limits_of[number])
            other &= (scores <= limits[-1]) & (100 * scores >= percent * limits[0])
            own, own_scores = ids[other], scores[other]
            # A slot reaches from above the next lower limit to its own.
            slots = np.searchsorted(limits, own_scores)
            for slot in np.unique(slots):
                inside = slots == slot
                best = highest(own_scores[inside], own[inside], negatives)
                rows.append((number, slot, own[inside][best], own_scores[inside][best]))
        return _found(block, rows)

    chosen = write_scratch(_best(meet(vectors, anchors, alike, FOUND), positives), "positives")
    limits = chosen.groupBy(*ANCHOR).agg(F.sort_array(F.collect_set("score")).alias("limits"))
    slots = _best(meet(vectors, write_scratch(anchors.join(limits, ANCHOR), "limits"), unlike, FOUND), negatives)
    # At most ``negatives`` for each of the ``positives``, best first.
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), F.col("vec_id").alias("negative_id"))))
    lists = slots.groupBy(*ANCHOR).agg(ranked.alias("ranked"))
    inside = lambda x: (-x.below <= F.col("score")) & (-100 * x.below >= percent * F.col("score"))
    window = F.slice(F.filter("ranked", inside), 1, negatives)
    pairs = chosen.join(lists, ANCHOR).select("anchor_id", F.col("vec_id").alias("positive_id"), "score", F.posexplode(window).alias("place", "found"))
    return pairs.select(
        "anchor_id",
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        "found.negative_id",
        F.col("score").alias("positive_score"),
        (-F.col("found.below")).alias("negative_score"),
    )
