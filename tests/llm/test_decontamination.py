from collections import Counter

import pytest

from cinetally.llm import decontamination, queries, simhash
from cinetally.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from cinetally.llm.simhash import HammingIndex
from tests.comparison import assert_rows
from tests.llm.corpora import documents, make_df, edge_case_rows


def benchmark_df(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def explode_leaks(leaks_df):
    return leaks_df.selectExpr("doc_id", "inline(leaks)").drop("distance")


def brute_force(rows, items):
    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def total_weight(counts):
        return sum(
            count * (len(items) // max(1, doc_freq[shingle])).bit_length()
            for shingle, count in counts.items()
        )

    doc_freq = Counter(
        shingle for _, text in items for shingle in count_shingles(text.split())
    )
    for doc_id, text in rows:
        for item_id, item in items:
            words, target = text.split(), count_shingles(item.split())
            window_size = min(len(item.split()), len(words))
            windows = [
                count_shingles(words[i : i + window_size])
                for i in range(len(words) - window_size + 1)
            ]
            similarities = [
                total_weight(window & target) / total_weight(window | target)
                for window in windows
            ]
            if (max_similarity := max(similarities, default=0)) >= 0.75:
                yield doc_id, item_id, similarities.index(
                    max_similarity
                ), window_size, max_similarity


@pytest.mark.parametrize(
    "index",
    [
        HammingIndex(),
        HammingIndex(radius=3, blocks=4),
        HammingIndex(radius=9, blocks=5),
    ],
)
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(
    spark, prose, index
):
    targets = [(i, i % 2, prose.getrandbits(simhash.BITS)) for i in range(40)]
    flip_masks = [
        sum(1 << bit for bit in prose.sample(range(simhash.BITS), prose.randint(0, 20)))
        for _ in range(1_500)
    ]
    probes = [
        (i, 0, prose.choice(targets)[2] ^ mask) for i, mask in enumerate(flip_masks)
    ]
    dfs = [
        spark.createDataFrame(rows, [key, "size", "fingerprint"])
        for key, rows in zip("pt", (probes, targets))
    ]
    pairs = [
        (p, t, (p_hash ^ t_hash).bit_count())
        for p, _, p_hash in probes
        for t, size, t_hash in targets
        if size == 0
    ]
    matches_df = index.search(*dfs, ["size"], spread_by="p").select(
        "p", "t", "distance"
    )
    assert_rows(matches_df, [pair for pair in pairs if pair[2] <= index.radius])


@pytest.mark.parametrize("broadcast_limit", [10**6, 0])
def test_edited_and_templated_items_match_brute_force(
    spark, prose, as_if_large, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", broadcast_limit)
    instruction = prose.text(25)
    repeated_phrase = prose.text(6)
    texts = [prose.text(size) for size in (5, 14, 30, 30, 60, 90)]
    texts += [f"{instruction} {prose.text(4)}" for _ in range(6)]
    items = list(enumerate([*texts, " ".join([repeated_phrase] * 5)]))
    injected = [
        prose.edited(text, n_edits) for _, text in items for n_edits in (0, 1, 2)
    ]
    rows = [
        (
            doc_id,
            f"{prose.text(prose.randint(0, 40))} {text} {prose.text(prose.randint(0, 9))}",
        )
        for doc_id, text in enumerate(
            [*injected, instruction, f"{repeated_phrase} {repeated_phrase}"]
        )
    ]
    expected = list(brute_force(rows, items))
    assert len({similarity for *_, similarity in expected}) > 5
    assert_rows(
        explode_leaks(find_leaks(documents(spark, rows), benchmark_df(spark, items))),
        expected,
    )


def test_text_shorter_than_item_uses_single_window(spark, prose):
    words = prose.words(40)
    items = [(1, " ".join(words))]
    parts = [words[:-1], words[2:], words[2:-2], words[:30], words[:30], words[:3]]
    rows = [(doc_id, " ".join(part)) for doc_id, part in enumerate(parts)]
    expected = [(0, 1, 0, 39, 35 / 36), (1, 1, 0, 38, 34 / 36), (2, 1, 0, 36, 32 / 36)]
    assert list(brute_force(rows, items)) == expected
    docs = documents(spark, rows)
    assert_rows(explode_leaks(find_leaks(docs, benchmark_df(spark, items))), expected)
    assert_rows(
        drop_contaminated(docs, benchmark_df(spark, items)).select("doc_id", "text"),
        rows[3:],
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, prose):
    item = prose.text(20)
    items = [
        (2, item),
        (1, item.upper()),
        (3, None),
        (4, " ?! "),
        (None, "Ünique short-item"),
    ]
    clean = edge_case_rows(prose)
    contaminated = [
        (1, f"{prose.text(30_000)}\n{', '.join(item.title().split())}"),
        (2, f"{item} {item}"),
        (None, item),
    ]
    contaminated += [(3, "the ünique short item")] * 2
    docs = documents(spark, clean + contaminated)
    leaks_df = find_leaks(docs, benchmark_df(spark, items))
    assert leaks_df.count() == docs.count()
    expected = [(1, 1, 30_000, 20, 1.0), (2, 1, 0, 20, 1.0), (None, 1, 0, 20, 1.0)] + [
        (3, None, 1, 3, 1.0)
    ] * 2
    assert_rows(explode_leaks(leaks_df), expected)
    decontaminated_df = drop_contaminated(docs, benchmark_df(spark, items))
    assert decontaminated_df.columns == docs.columns
    assert_rows(decontaminated_df.select("doc_id", "text"), clean)


def test_finds_all_generated_leaks_without_python_udfs(
    spark, small_data, assert_native
):
    items = [
        " ".join(row.text.split())
        for row in spark.read.parquet(f"{small_data}/benchmark.parquet").collect()
    ]
    docs = spark.read.parquet(f"{small_data}/documents.parquet").collect()
    expected_ids = {
        row.doc_id
        for row in docs
        if any(item in " ".join(row.text.split()) for item in items)
    }
    result_df = queries.benchmark_leaks(spark, small_data)
    assert (
        {row.doc_id for row in result_df.collect() if row.contaminated}
        == expected_ids
        != set()
    )
    assert_native(result_df)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c d e f")]), ([(1, "a b c d e f")], [])]
)
def test_empty_tables(spark, rows, items):
    assert_rows(
        find_leaks(documents(spark, rows), benchmark_df(spark, items)),
        [(doc_id, []) for doc_id, _ in rows],
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="threshold"):
        LeakRule(threshold=0)
    with pytest.raises(ValueError, match="blocks"):
        HammingIndex(blocks=7)
