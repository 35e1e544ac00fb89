"""Compute connected components by randomized contraction.

Each member is assigned a leader, the member with the lowest random priority that it is known to be
connected to, and the groups are rewritten in terms of those leaders. Each contraction removes at least
a quarter of the members on average, so even a long path takes a logarithmic number of iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Tasks also compute local
components within each chunk of rows, which in practice shrinks the graph much faster. Once the
remaining graph fits in one chunk, a final pass resolves it in a single partition.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.joins import lookup_join
from cinetally.workspace import materialize

MEMBERS_PER_CHUNK = 500_000


def connected_components(
    groups: DataFrame, chunk_size: int = MEMBERS_PER_CHUNK
) -> DataFrame:
    """Return the ``component`` of each ``member``, given arrays of connected ``members``.

    Each component is identified by one of its members. Arrays must be non-empty and contain no nulls.
    """
    groups = _assign_group_ids(groups)
    contractions = []
    while True:
        contractions.append(_choose_leaders(groups, len(contractions), chunk_size))
        groups = _assign_group_ids(_contract_groups(groups, contractions[-1]))
        if groups.agg(F.zeroifnull(F.sum(F.size("members")))).first()[0] <= chunk_size:
            break
    labels = _choose_leaders(groups.coalesce(1), len(contractions), chunk_size).toDF(
        "member", "component"
    )
    first_contraction, *later_contractions = contractions
    for leaders in reversed(later_contractions):
        labels = materialize(_propagate_labels(leaders, labels))
    return _propagate_labels(first_contraction, labels)


def _assign_group_ids(groups: DataFrame) -> DataFrame:
    return materialize(
        groups.select(F.monotonically_increasing_id().alias("group"), "members")
    )


def _choose_leaders(groups: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    member_type = groups.schema["members"].dataType.elementType.simpleString()
    schema = f"member {member_type}, leader {member_type}, priority long"
    priorities = F.transform("members", lambda member: F.xxhash64(F.lit(seed), member))
    return materialize(
        groups.select("members", priorities.alias("priorities"))
        .mapInArrow(partial(_leaders_by_chunk, chunk_size=chunk_size), schema)
        .groupBy("member")
        .agg(F.min(F.struct("priority", "leader"))["leader"].alias("leader"))
    )


def _contract_groups(groups: DataFrame, leaders: DataFrame) -> DataFrame:
    members = groups.select("group", F.explode("members").alias("member"))
    return (
        lookup_join(members, leaders, ["member"], spread_by="group")
        .groupBy("group")
        .agg(F.sort_array(F.collect_set("leader")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .distinct()
    )


def _propagate_labels(leaders: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each member its leader's component. An unlabeled leader is isolated and becomes the component ID."""
    joined = lookup_join(
        leaders,
        labels.toDF("leader", "component"),
        ["leader"],
        spread_by="member",
        how="left",
    )
    return joined.select("member", F.coalesce("component", "leader").alias("component"))


def _leaders_by_chunk(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    chunk, member_count = [], 0
    for batch in batches:
        chunk.append(batch)
        member_count += len(batch["members"].flatten())
        if member_count >= chunk_size:
            yield _chunk_leaders(pa.concat_batches(chunk))
            chunk, member_count = [], 0
    if member_count:
        yield _chunk_leaders(pa.concat_batches(chunk))


def _chunk_leaders(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Map each member to the lowest-priority member of its connected component within the chunk."""
    encoded = chunk["members"].flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    priority = np.empty(len(encoded.dictionary), dtype=np.int64)
    priority[codes] = chunk["priorities"].flatten().to_numpy()
    priority_order = np.argsort(priority)
    nodes = np.argsort(priority_order)[codes]
    group_sizes = chunk["members"].value_lengths().to_numpy()
    first_nodes = np.repeat(nodes[np.cumsum(group_sizes) - group_sizes], group_sizes)
    leader = priority_order[_find_component_roots(nodes, first_nodes, len(priority))]
    members = encoded.dictionary
    return pa.record_batch(
        {
            "member": members.take(priority_order),
            "leader": members.take(leader),
            "priority": priority[leader],
        }
    )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        src_root, dst_root = root[src], root[dst]
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (root != root[root]).any():
            root = root[root]
    return root
