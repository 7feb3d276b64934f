"""Packing against best-fit decreasing on single pieces, and token ids against the tokenizer."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wharf.llm import packing


def best_fit(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        gaps.remove(min(fits)) if fits else None
        gaps.append((min(fits) if fits else capacity) - n)
    return len(gaps)


@pytest.mark.parametrize("seed", range(6))
def test_as_few_sequences_as_best_fit(spark, seed):
    rng = np.random.default_rng(seed)
    lengths = [int(n) for n in (rng.integers(1, 101, 400), rng.integers(20, 40, 300), [50] * 99, [1] * 250, [100, 51, 51, 49], rng.integers(30, 60, 301))[seed]]
    frame = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id int, length bigint").repartition(5)
    places = defaultdict(list)
    for r in packing.pack(frame, capacity=100).collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(map(len, places.values())) == len(lengths)
    for own in places.values():
        end = 0
        for offset, n in sorted(own):
            assert offset == end
            end += n
        assert end <= 100
    assert len(places) <= best_fit(lengths, 100)


def test_rows_without_a_length(spark):
    frame = spark.createDataFrame([(1, None, 5), (2, 0, 5), (3, 7, 5), (3, 7, 5)], "id int, length bigint, offset int")
    got = sorted((r["id"], r["sequence_id"], r["offset"]) for r in packing.pack(frame).collect() if r["id"] > 2)
    assert sorted(o for _, _, o in got) == [0, 7]
    assert all(r["sequence_id"] is None for r in packing.pack(frame).collect() if r["id"] < 3)
    assert packing.pack(frame.limit(0)).count() == 0
    with pytest.raises(ValueError, match="2049"):
        packing.pack(spark.createDataFrame([(2049,)], "length bigint"))


def test_packed_ids_are_the_tokenizers(spark, data_dir):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    # made-up words that need the tokenizer's general handling
    odd = ["a's don't I'LL 'S", "<|endoftext|>x", "É́ ẞ ΑΣ", "\x1c a\x85b\t\td", "日本語 4.5 ½", None, "", "word, " * 3000, " \n "]
    texts = dict(enumerate(odd + [r["text"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]))
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    pieces = packing.token_pieces(frame, path).checkpoint()
    whole = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}
    rows = pieces.collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows} == {
        (k, p): (at, ids[at:at + 2048]) for k, ids in whole.items() for p, at in enumerate(range(0, len(ids), 2048))}
    sequences = packing.sequence_ids(packing.pack(pieces)).collect()
    assert Counter(np.concatenate([np.frombuffer(r["ids"], "<u4") for r in sequences]).tolist()) == Counter(i for ids in whole.values() for i in ids)
    report = packing.pack_documents(frame, path).where("doc_id = 0").first()
    assert report["ids_crc32"] == zlib.crc32(np.array(whole[0], "<u4").tobytes())
