import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing, token_counts
from tidemark.llm.vocabulary import tokenizer_path

PIECES = [" ", "  ", "\n", " \n", "\t", "a", "Foo", "'s", "'ll", "12", "<|endoftext|>", "é", " ", "　", "\x1c", "\x85", "!", "中", ". ", "😀", "ß", "İ", "\0"]


def odd_texts(n):
    draw = random.Random(5)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    extra = [(i, text) for i, text in enumerate(odd_texts(300), 10**9)] + [(None, None), (None, "x " * 60_000)]
    return docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string")).cache()


def test_counts_equal_those_of_the_tokenizer(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(docs, path).collect()
    assert len(rows) == docs.count()
    assert all(row["n_tokens"] == len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids) for row in rows)


def test_packed_pieces_give_back_every_document(docs):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs.repartition(3), path, limit=512).toPandas()
    named = pieces[pieces["doc_id"].notna()].sort_values(["doc_id", "start"])
    texts = {row["doc_id"]: row["text"] for row in docs.collect() if row["doc_id"] is not None}
    joined = named.groupby("doc_id")["ids"].agg(b"".join)
    assert set(joined.index) == set(texts)
    for doc_id, ids in joined.items():
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
    sizes = pieces.groupby("sequence_id")["length"].sum()
    padding = sum(512 - n for n in sizes if n & (n - 1))
    assert sizes.max() <= 512 and padding < 0.05 * sizes.sum()


def test_cuts_cost_as_little_as_the_best_of_all():
    draw = random.Random(3)
    for _ in range(60):
        positions = [0]
        while len(positions) < 9:
            positions.append(positions[-1] + draw.randint(1, 6))
        costs = [draw.choice([0, 2, 5]) for _ in positions]
        limit = 8

        def cost(cuts):
            rest = positions[-1] - (positions[cuts[-1]] if cuts else 0)
            total, at = packing.HARD_CUT * rest.bit_count(), 0
            for c in cuts:
                if positions[c] - at > limit:
                    return float("inf")
                total += limit - (positions[c] - at) + costs[c]
                at = positions[c]
            return total if rest < limit else float("inf")

        every = [[c for c in range(1, 9) if bits >> c & 1] for bits in range(0, 512, 2)]
        found = [positions.index(p) for p in packing.best_cuts(positions, costs, limit, last=True)]
        assert cost(found) == min(map(cost, every))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, tokenizer_path("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(empty, tokenizer_path("byte_bpe_50k.json")).count() == 0
