"""Token groups of two tokenizers against a walk over common token ends."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ridelake.llm import alignment
from tests.conftest import data_dir

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts: null, empty, blank, repeated, with marks, tokens' names and odd characters, and long.
ODD = [None, "", " ", "a", "a", "  two  spaces ", "tab\tand\nbreak", "a▁mark", "<0x41> <|endoftext|> </s>", "é🦙 \x00 ﬁ ½", "no end " * 3000, "x" * 5000]


def table(spark, texts):
    # Columns that clash with the operator's own names are ignored.
    return spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, a_ids string, n_a string")


def plain_groups(text):
    """Groups of (ids of A, ids of B) between the places where both have an end."""
    pair = alignment.TokenizerPair(*FILES)
    ((a, b),) = pair.encode([text])
    groups, at = [], [0, 0]
    ends = [np.cumsum([len(x[i]) for i in ids]).tolist() for x, ids in ((pair.a_bytes, a), (pair.b_bytes, b))]
    for end in sorted(set(ends[0]) & set(ends[1])):
        cut = [x.index(end) + 1 for x in ends]
        groups.append((a[at[0] : cut[0]].tolist(), b[at[1] : cut[1]].tolist()))
        at = cut
    return groups


@pytest.fixture(scope="module")
def texts(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").orderBy("doc_id").limit(12)
    return ODD + [r.text for r in docs.collect()]


def test_links_equal_a_walk_over_common_ends(spark, texts):
    groups = [plain_groups(t) for t in texts]
    counts = Counter((a[-1], b[-1]) for text in groups for a, b in text)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    linked = alignment.links(table(spark, texts), *FILES)
    got = {r.doc_id: r for r in alignment.with_link_counts(spark, linked).collect()}
    for k, text in enumerate(groups):
        links = [(a[-1], b[-1]) for a, b in text]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in text)
        assert got[k].asDict() == {
            "doc_id": k, "n_a": sum(len(a) for a, _ in text), "n_b": sum(len(b) for _, b in text),
            "n_groups": len(text), "n_links": len(text), "count_sum": sum(counts[x] for x in links),
            "n_best": sum(counts[x] == highest[x[1]] for x in links),
            "groups_sha256": sha256(written.encode()).hexdigest() if text else "",
        }


def test_tokens_give_back_the_text(spark):
    pair = alignment.TokenizerPair(*FILES)
    for text, (a, b) in zip(ODD, pair.encode(ODD)):
        whole = b"" if not text or "▁" in text else f" {text}".encode()
        assert b"".join(pair.a_bytes[x] for x in a) == b"".join(pair.b_bytes[x] for x in b) == whole


def test_byte_tokenizer_equals_its_file(texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(FILES[0])
    plain.encode_special_tokens = True
    own = alignment.ByteTokenizer(FILES[0])
    every = "".join(f"a{x}b {x}1{x}  " for x in map(chr, range(0x3100)) if x.isprintable() or x.isspace())
    tokens = [t.decode(errors="ignore") for t in own.ranks]
    for text in [*filter(None, texts), every, *tokens, " " * 120_000 + "a"]:
        assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_groups_hold_all_tokens(spark, texts):
    for row in alignment.align(table(spark, texts), *FILES).collect():
        groups = plain_groups(texts[row.doc_id])
        assert (row.a_ids, row.b_ids) == tuple([i for g in groups for i in g[side]] for side in (0, 1))
        assert (row.a_sizes, row.b_sizes) == tuple([len(g[side]) for g in groups] for side in (0, 1))


def test_long_chains_of_overlapping_tokens():
    # One side ends at all even places, the other at odd ones: a single group.
    even, odd = np.arange(2, 2001, 2), np.array([*range(1, 2000, 2), 2000])
    assert [x.tolist() for x in alignment.group_sizes(even, odd)] == [[1000], [1001]]


def test_no_documents(spark):
    linked = alignment.links(table(spark, []), *FILES)
    assert alignment.with_link_counts(spark, linked).count() == 0
