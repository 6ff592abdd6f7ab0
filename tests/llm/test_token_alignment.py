"""Token alignment against a token-by-token version; all texts are made up for the tests."""

import os
from collections import Counter

import pytest

from wordloom.llm.token_alignment import align_tokens, byte_letters

TEXTS = [
    "héllo 𝔘x  yéé <|endoftext|> a\nb q <s> <0x41> ", "a▁ b", "  lead", None, "", " ", "  ", "é x y", "a\n  b", "a\n b c",
    "tail\n", " x ﷽ 😀😀", "a\x1c b\x1c  c", "x" * 3000, "\t\ttab\ttab", "it's   we'll", "a\x85 b", " \n", "tail\n",
]


def tokens(text, a, b):
    letters = byte_letters()
    encoded = a.encode(" " + text, add_special_tokens=False)
    ours = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in encoded.ids]
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    theirs = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    whole = (" " + text).encode()
    return (ours, theirs) if all(b"".join(x for _, x in side) == whole for side in (ours, theirs)) else ([], [])


def owners(side):
    """For each byte, the number of its token."""
    return [n for n, (_, raw) in enumerate(side) for _ in raw]


@pytest.fixture(scope="module")
def expected():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = []
    for text in TEXTS:
        ours, theirs = tokens(text, a, b) if text else ([], [])
        links = list(dict.fromkeys(zip(owners(ours), owners(theirs))))
        groups, last = [], (-1, -1)
        for at, (i, j) in enumerate(links):
            if at + 1 == len(links) or (links[at + 1][0] > i and links[at + 1][1] > j):
                sides = ours[last[0] + 1 : i + 1], theirs[last[1] + 1 : j + 1]
                groups.append("|".join(",".join(str(t) for t, _ in side) for side in sides))
                last = i, j
        found.append((len(ours), len(theirs), groups, [(ours[i][0], theirs[j][0]) for i, j in links]))
    times = Counter(link for *_, links in found for link in links)
    most = Counter()
    for (_, b_id), n in times.items():
        most[b_id] = max(most[b_id], n)
    return [
        (n, m, len(groups), len(links), sum(times[x] == most[x[1]] for x in links), sum(times[x] for x in links), ";".join(groups))
        for n, m, groups, links in found
    ]


@pytest.mark.parametrize("chunk_chars, usual_pairs", [(1, 0), (1, 12), (10_000, 500_000)])
def test_groups_links_and_counts(spark, expected, chunk_chars, usual_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    rows = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", chunk_chars, usual_pairs).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == expected


def test_no_documents_and_rows_without_id(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert align_tokens(docs.where("false"), *files).collect() == []
    assert [(r.doc_id, r.n_links, r.count_sum) for r in align_tokens(docs, *files).collect()] == [(None, 2, 4)] * 2
