"""Token files, token alignment and whitening against plain versions.  All texts are made up."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from streamflat.llm import token_alignment, token_files, whitening
from streamflat.session import work_path

TEXTS = [(4, "The cat sat.\n\nOn  the mat, 1234 times!"), (2, None), (3, ""), (1, "naïve café 日本語 🙂 don't"), (7, "the cat, the cat"), (7, "the cat, the cat"),
         (8, "a piece▁sign is changed"), (None, "  spaces around  "), (9, "<|endoftext|> and <|startoftext|> <s>"), (10, "x" * 3000), (11, "word " * 4000), (7, "other"),
         (12, "a\x01b \x01 c<|endoftext|>d")]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, ids string, pairs int, start int")


# ---------------------------------------------------------------- token files

def test_words_encoded_together_equal_the_library():
    words = "plain Plain, end. İstanbul ΣΑΣ, ñandú! e\u0301t\u00e9 ﬁne; ǅ? it's 'S x's, 12, a1. don't! ... ., ² ª, <|endoftext|> <|endoftext|>, \n a\nb, ا́ب".split(" ")
    encoder = token_files.encoder_of(open(vocabulary("word_bpe_49k.json"), "rb").read(), "<u4")
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(words)] == [e.ids for e in encoder.tokenizer.encode_batch(words, add_special_tokens=False)]


def test_repeated_words_are_looked_up_once():
    class Counting(token_files.WordEncoder):
        lookups = 0

        def __getitem__(self, part):
            self.lookups += 1
            return super().__getitem__(part)

    encoder = Counting(open(vocabulary("word_bpe_49k.json"), "rb").read(), "<u4")
    texts = ["The cat, the dog. " * 500, "THE dog\n" * 500]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [ids.tolist() for ids in encoder.library_ids(texts)]
    assert encoder.lookups <= 10


def test_every_letter_before_punctuation_equals_the_library():
    """Among them are letters that the library takes apart, such as U+0958 and U+FB1D."""
    encoder = token_files.encoder_of(open(vocabulary("word_bpe_49k.json"), "rb").read(), "<u4")
    words = [f"a{letter}!" for letter in map(chr, range(0x10000)) if letter.isalpha()]
    assert encoder.encode(words) == [ids.tobytes() for ids in encoder.library_ids(words)]


def test_ranks_of_every_length_survive():
    edges = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32)
    for n in range(1, 40):
        ranks = np.random.default_rng(n).choice(edges, n)
        control, data = token_files.encode_ranks(ranks)
        assert len(control) == -(-n // 4) and token_files.decode_ranks(control, data, n).tolist() == ranks.tolist()


@pytest.mark.parametrize("file_tokens", [1 << 24, 500])
def test_token_files_hold_every_document_in_order(spark, file_tokens):
    encoded = token_files.token_ids(documents(spark, TEXTS), vocabulary("word_bpe_49k.json"))
    files = token_files.write_files(encoded, work_path(spark, "tokens"), file_tokens=file_tokens)
    found = sorted(token_files.read_files(files).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    expected = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])) for i, t in TEXTS)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == expected
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 4, 7, 7, 7, 8, 9, 10, 11, 12]
    assert [r.start for r in found] == np.cumsum([0] + [len(r.ids) // 4 for r in found])[:-1].tolist()
    assert (files.count() > 1) == (file_tokens == 500)


def test_token_files_are_read_in_parallel(spark):
    rows = [(i, "some words " * 50) for i in range(64)]
    encoded = token_files.token_ids(documents(spark, rows), vocabulary("word_bpe_49k.json"))
    files = token_files.write_files(encoded, work_path(spark, "tokens"), file_tokens=800)
    tasks = token_files.read_files(files).select(F.spark_partition_id()).distinct().count()
    assert files.count() > 4 and tasks >= files.count() // 2


def test_no_documents_give_no_files(spark):
    encoded = token_files.token_ids(documents(spark, []), vocabulary("word_bpe_49k.json"))
    files = token_files.write_files(encoded, work_path(spark, "tokens"))
    assert files.collect() == [] and token_files.read_files(files).collect() == []


# ---------------------------------------------------------------- token alignment

def brute_alignment(rows):
    """Links and groups of every text by comparing all its tokens with each other."""
    a_side, b_side = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    a_side.encode_special_tokens = True
    # Characters that stand for bytes in this vocabulary: printable ones for themselves, the others from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}

    def spans(ids, content):
        ends = np.cumsum([len(content(i)) for i in ids]).tolist()
        return list(zip(ids, [0, *ends[:-1]], ends)), b"".join(map(content, ids))

    found = []
    for doc_id, text in rows:
        a, a_bytes = spans(a_side.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(byte_of[c] for c in a_side.id_to_token(i)))
        b, b_bytes = spans(b_side.encode(text or ""), lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
                           else b_side.id_to_piece(i).replace("▁", " ").encode())
        if not text or not a_bytes == b_bytes == (" " + text).encode():
            a, b = [], []
        links = [(i, j) for i, start, end in a for j, other, stop in b if start < stop and other < end]
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [[",".join(str(i) for i, start, _ in side if low <= start < high) for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        found.append((doc_id, len(a), len(b), len(groups), links, ";".join("|".join(g) for g in groups)))
    counts = Counter(link for row in found for link in row[4])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(doc_id, n_a, n_b, n_groups, len(links), groups, sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links))
            for doc_id, n_a, n_b, n_groups, links, groups in found]


@pytest.mark.parametrize("broadcast_pairs", [token_alignment.BROADCAST_PAIRS, 0])
def test_alignment_equals_comparing_all_tokens(spark, broadcast_pairs):
    rows = [(i, text[:2000] if text else text) for i, text in TEXTS]
    model = vocabulary("piece_bpe_32k.model")
    aligned = token_alignment.aligned_texts(documents(spark, rows), vocabulary("byte_bpe_50k.tiktoken"), model)
    found = token_alignment.with_link_counts(aligned, model, broadcast_pairs).collect()
    order = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found), key=order) == sorted(brute_alignment(rows), key=order)


def test_texts_in_several_chunks_align_alike(spark, monkeypatch):
    aligner = token_alignment.Aligner(*(open(vocabulary(name), "rb").read() for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")))
    texts = [text for _, text in TEXTS]
    whole = [column.to_pylist() for column in aligner.align(texts)]
    monkeypatch.setattr(token_alignment, "CHUNK_CHARACTERS", 50)
    parts = [aligner.align(texts[a:b]) for a, b in token_alignment.chunks(texts)]
    assert len(parts) > 3 and [sum((part[k].to_pylist() for part in parts), []) for k in range(len(whole))] == whole


def test_no_texts_align_to_nothing(spark):
    model = vocabulary("piece_bpe_32k.model")
    aligned = token_alignment.aligned_texts(documents(spark, []), vocabulary("byte_bpe_50k.tiktoken"), model)
    assert token_alignment.with_link_counts(aligned, model).collect() == []


# ---------------------------------------------------------------- whitening

def embeddings(spark, rows):
    return whitening.scaled(spark.createDataFrame([(i, v, "y", 3) for i, v in rows], "vec_id long, embedding array<double>, x string, component int"))


def whitened(spark, rows, components=4):
    vectors = embeddings(spark, rows)
    return whitening.whiten(vectors, whitening.fit_components(vectors, components)).collect()


def check(rows, found, dims, components=4):
    """Compare with an eigenvalue decomposition of the covariance."""
    kept = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows
            if v is not None and len(v) == dims and all(c is not None and abs(c) < 2**55 for c in v)]
    fit = np.unique(np.array([v for _, v in kept]), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = (part[..., ::-1] for part in np.linalg.eigh(covariance))
    assert len(found) == len(kept) * components and {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-9
    expected = Counter()
    for i, v in kept:
        for k in range(components):
            expected[i, k + 1, int(((n * v - sums) ** 2).sum()), round(abs((v - sums / n) @ axes[:, k]) / values[k] ** 0.5, 6), round(values[k] / values.sum(), 9)] += 1
    assert Counter((r.vec_id, r.component, r.deviation, round(abs(r.whitened), 6), round(r.explained, 9)) for r in found) == expected


def test_whitening_equals_an_eigenvalue_decomposition(spark):
    random = np.random.default_rng(5)
    rows = [(i, (random.normal(size=6) * [9, 7, 5, 3, 2, 1]).tolist()) for i in range(200)]
    rows += rows[:50] + [(0, None), (1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2, [float("nan")] * 6), (3, [float("inf")] * 6), (4, [1e300] * 6), (5, []), (6, [1.0, 2.0])]
    check(rows, whitened(spark, rows), 6)


def test_whitening_of_vectors_in_a_plane(spark):
    random = np.random.default_rng(6)
    rows = [(i, [float(a), float(b), 3.0, float(a + b), 0.0]) for i, (a, b) in enumerate(random.integers(-9, 9, (80, 2)))]
    check(rows, whitened(spark, rows), 5, components=2)


def test_whitening_without_variance(spark):
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == [] and whitened(spark, [(1, None)]) == [] and whitened(spark, []) == []


def test_deviations_beyond_64_bits_are_exact():
    x, sums = np.array([[2**40, 5]]), [3, 2**50]
    assert whitening.deviations(x, 10**6, sums) == [(10**6 * 2**40 - 3) ** 2 + (5 * 10**6 - 2**50) ** 2]
