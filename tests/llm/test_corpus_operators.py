"""Each corpus operator on small tables built here, odd rows included.  All texts are made up."""

import os
import zlib

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from streamflat.llm import (
    byte_pairs, licenses, line_cleaning, near_duplicates, packing, pieces, pseudonyms, quality, search, toxicity, warc,
)
from streamflat.llm.components import components

SCHEMA = "doc_id long, text string, score double, ids string, label int"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def prose(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, "  two  spaces and ▁ 🙂\x00 "), (6, prose(6)), (7, prose(6)), (7, prose(6)),
       (8, prose(8, 9000)), (9, "x" * 5000), (None, prose(9))]


def table(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 0.5, "x", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


@pytest.fixture(scope="module")
def none(spark):
    return table(spark, [])


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_named_special_tokens_get_their_ids():
    texts = ["a <|endoftext|> b  <|endoftext|>c<|endoftext|>", "<|endoftext|>", "x <|endoftext|>", " <|endoftext|> y"]
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        found = byte_pairs.BytePairEncoder(file.read()).encode(texts)
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_token_once(odd, none):
    rows = packing.packed(odd, vocabulary("byte_bpe_50k.tiktoken")).collect()
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in ODD:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for piece, length in enumerate(packing.cut_lengths(len(ids), 1024)):
            expected.append((doc_id, piece, at, length, zlib.crc32(ids[at:at + length].tobytes())))
            at += length
    order = lambda r: (r[0] is None, r)
    assert sorted((tuple(r)[:5] for r in rows), key=order) == sorted(expected, key=order)
    filled: dict = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024 and len(filled) <= -(-sum(filled.values()) // 1024) + 1
    assert packing.packed(none, vocabulary("byte_bpe_50k.tiktoken")).collect() == []


def test_sum_of_squares_choice_matches_brute_force():
    lengths, capacity = np.random.default_rng(1).integers(1, 12, 60), 12
    bins, offsets = packing.sum_of_squares_bins(lengths, capacity)
    gaps: dict[int, int] = {}
    for size, target, offset in zip(lengths.tolist(), bins.tolist(), offsets.tolist()):
        def squares(gap):
            after = [g for g in gaps.values() if g]
            after.remove(gap)
            after += [gap - size] if gap > size else []
            return sum(after.count(g) ** 2 for g in set(after))

        fitting = [g for g in gaps.values() if g >= size]
        assert offset == capacity - gaps.get(target, capacity)
        if fitting:
            assert squares(gaps[target]) == min(map(squares, fitting))
        gaps[target] = gaps.get(target, capacity) - size


def test_pieces_equal_the_library(odd, none):
    model = vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    expected = []
    for doc_id, text in ODD:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((str(doc_id), ids, library.decode(ids)))
    found = pieces.decode(pieces.encode(odd, model), model).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in found) == sorted(expected)
    encoder = pieces.encoder_of(open(model, "rb").read())
    for word in ["▁hello", "▁▁▁a", "▁" + "ab" * 30, "▁日本語"]:
        assert encoder.merge_words([word]) == [pieces.packed(encoder.merge_word(word))]
    assert pieces.encode(none, model).collect() == []


def test_license_notices_with_errors(spark, odd, none):
    docs = table(spark, [(1, "Released under the MIT License."), (2, "See: licenced under the GNU Genral Public License, version 3"),
                         (3, "submit licenses"), (4, "mit license mit license")])
    found = {r.doc_id: r for r in licenses.license_notices(docs).collect()}
    assert [tuple(p) for p in found[1].phrases] == [("mit", 3)] and found[1].notices[0].errors == 0
    assert found[2].phrases == [] and (found[2].notices[0].label, found[2].notices[0].word, found[2].notices[0].errors) == ("gpl", 1, 2)
    assert found[3].phrases == [] and found[3].notices == []
    assert [p.word for p in found[4].phrases] == [0, 2]
    assert licenses.license_notices(odd).count() == len(ODD) and licenses.license_notices(none).collect() == []


def test_telling_words_of_licenses_are_exact():
    search = licenses.NoticeSearch(licenses.PHRASES, licenses.NOTICES)
    for text, labels in [("Licensed under CC BY-SA 4.0", ["cc-by-sa"]), ("Licensed under CC BY-ND 4.0", ["cc-by-nd"]),
                         ("Licensed under CC BY-NC 4.0", ["cc-by-nc"]), ("Relesed under the MPL license", ["mpl"]),
                         ("released under the XYZ license", []), ("Released undr the MIT licence", ["mit"])]:
        assert [notice[0] for notice in search.scan(text)[2]] == labels, text


def test_notices_equal_a_search_without_seeds():
    """Every word sequence compared by edit distance, against the seeded search."""
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    notice = "licensed under the APACHE license version 2 0"
    search, random = licenses.NoticeSearch({}, {notice: "apache"}), np.random.default_rng(4)
    plain = notice.lower()
    for _ in range(60):
        letters = list(plain)
        for at in random.integers(0, len(letters), random.integers(0, 6)):
            letters[at] = random.choice(["", "x", letters[at] + "q"])
        words = f"one two {''.join(letters)} three".split()
        spans = [" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)]
        least = min((distance(span, plain) for span in spans if "apache" in span.split()), default=99)
        found = search.scan(" ".join(words))[2]
        assert [f[3] for f in found] == ([least] if least <= licenses.allowed_errors(plain) else []), words


def test_license_scan_takes_linear_time():
    search = licenses.NoticeSearch(licenses.PHRASES, licenses.NOTICES)
    n_words, phrases, notices = search.scan("released undr the mit license " * 40_000)
    assert (n_words, len(phrases), len(notices)) == (200_000, 40_000, 40_000)
    assert phrases[-1] == ("mit", 199_998) and notices[-1][1] == 199_995


def test_license_phrases_of_any_words(spark):
    docs = table(spark, [(1, "In the public domain."), (2, "republic domain")])
    found = {r.doc_id: r.phrases for r in licenses.license_notices(docs, {"public domain": "free"}).collect()}
    assert [tuple(p) for p in found[1]] == [("free", 2)] and found[2] == []


def test_toxicity_learns_the_marked_words(spark, odd):
    texts = [(i, prose(i) + (" you rotten fool" if i % 4 == 0 else "")) for i in range(600)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(600)] + [(None, 1, 1), (5, None, 1)], "doc_id long, toxic int, quality int")
    score = toxicity.scorer(toxicity.train(docs, labels))
    fresh = table(spark, [(i, prose(i) + (" you rotten fool" if i % 4 == 0 else "")) for i in range(1000, 1100)])
    assert all((r.s >= toxicity.TOXIC) == (r.doc_id % 4 == 0) for r in fresh.select("doc_id", score("text").alias("s")).collect())
    assert all(0 <= r[0] <= 1 for r in odd.select(score("text")).collect())
    untaught = toxicity.scorer(toxicity.train(docs, labels.limit(0)))
    assert {r[0] for r in odd.select(untaught("text")).collect()} == {0.5}


def test_training_rows_are_read_in_parallel(spark):
    @F.udf("string")
    def task(text):
        return str(TaskContext.get().partitionId())

    docs = table(spark, [(i, prose(i)) for i in range(100)]).repartition(4).withColumn("text", task("text"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, toxic int")
    rows = toxicity.lessons(docs, labels, "toxic")
    assert rows.rdd.getNumPartitions() == 1 and len({r.text for r in rows.collect()}) == 4


@pytest.mark.parametrize("share", [0.2, 0.5, 0.85])
def test_class_prior_without_bad_labels(share):
    """Made-up features: good texts lie around 0, bad ones around 3."""
    random = np.random.default_rng(1)
    good = random.random(3000) < share
    unlabelled = random.normal(np.where(good, 0, 3)[:, None], 1, (3000, 4))
    positive = random.normal(0, 1, (1000, 4))
    prior = quality.class_prior(positive, unlabelled)
    assert abs(prior - share) < 0.06
    accepted = quality.fit(positive, unlabelled, prior).score(unlabelled) >= quality.GOOD
    assert accepted[good].mean() > 0.95 and accepted[~good].mean() < 0.05


def test_quality_learns_without_bad_examples(spark, odd):
    def text(i):
        return prose(i) if i % 5 else prose(i).replace(" ", " ### $$ ")

    docs = table(spark, [(i, text(i)) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 600, 2)], "doc_id long, quality int")
    score = quality.scorer(quality.train(docs, labels))
    fresh = table(spark, [(i, text(i)) for i in range(1000, 1100)])
    assert all((r.s >= quality.GOOD) == (r.doc_id % 5 > 0) for r in fresh.select("doc_id", score("text").alias("s")).collect())
    assert all(0 <= r[0] <= 1 for r in odd.select(score("text")).collect())


def test_blocks_keep_every_similar_pair():
    random, blocks = np.random.default_rng(5), ([], [])
    texts = {}
    for i in range(80):
        words = [f"s{x}" for x in range(100)]
        for at in random.integers(0, 100, random.integers(0, 7)):
            words[at] = f"new{random.integers(0, 9)}"
        texts[i] = " ".join(words)
        hashes, weights = near_duplicates.runs(near_duplicates.words_of(texts[i]))
        blocks[i % 2].append({"doc_id": i, "group": i // 8, "runs": hashes.tobytes(),
                              "weights": weights.astype(np.float32).tobytes()})
    pairs = {(a, b) for a in texts for b in texts if a > b and a % 2 != b % 2 and a // 8 != b // 8}
    alike = {(a, b) for a, b in pairs if near_duplicates.similarity(texts[a], texts[b]) >= near_duplicates.SIMILAR}
    found = set(near_duplicates.most_alike(*blocks))
    assert alike <= found <= pairs and len(found) < 1.1 * len(alike) + 5 < len(pairs)


def test_near_duplicates_match_all_pairs(spark, odd, none):
    random, texts = np.random.default_rng(3), []
    for i in range(120):
        words = [f"w{x}" for x in random.integers(0, 5000, 80)] if i % 4 == 0 else list(texts[-1][1].split())
        if i % 4:
            words[random.integers(0, 80)] = f"new{i}"
        texts.append((i, " ".join(words)))
    source = [f"s{x}" for x in range(100)]
    for i in range(120, 180):
        words = list(source)
        for at in random.integers(0, 100, random.integers(0, 9)):
            words[at] = f"new{random.integers(0, 40)}"
        texts.append((i, " ".join(words)))
    links = [(a, b) for a, x in texts for b, y in texts if a < b and near_duplicates.similarity(x, y) >= near_duplicates.SIMILAR]
    group = {i: i for i, _ in texts}
    assert len(links) > 200
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert dict(near_duplicates.near_duplicate_groups(table(spark, texts)).collect()) == group
    assert set(map(tuple, near_duplicates.near_duplicate_groups(odd).collect())) == {(i, i) for i in (1, 2, 3, 4, 5, 6, 8, 9)} | {(7, 6)}
    assert near_duplicates.near_duplicate_groups(none).collect() == []


def test_one_row_of_each_group_stays_without_unique_ids(spark):
    docs = table(spark, [(None, prose(1)), (None, prose(1)), (3, prose(2)), (3, prose(2)), (4, prose(2)), (None, prose(2)), (5, prose(3))])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(prose(1), None), (prose(2), 3), (prose(3), 5)])
    groups = near_duplicates.groups_of_all(docs).collect()
    assert sorted(map(str, map(tuple, groups))) == sorted(map(str, [(None, None)] * 2 + [(3, 3)] * 2 + [(4, 3), (None, 3), (5, 5)]))


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 130)}


def test_search_matches_brute_force(spark, odd, none):
    random = np.random.default_rng(4)
    texts = [(i, " ".join(f"w{x}" for x in random.zipf(1.4, random.integers(1, 60)) % 300)) for i in range(400)]
    docs = table(spark, texts)
    found = search.search(docs, docs.where("doc_id < 15"), best=5).collect()
    bags = [text.split() for _, text in texts]
    df = {w: sum(w in bag for bag in map(set, bags)) for bag in bags for w in bag}
    mean = sum(map(len, bags)) / len(bags)
    for query in range(15):
        def score(bag):
            norm = search.K1 * (1 - search.B + search.B * len(bag) / mean)
            return sum(np.log(1 + (len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * bag.count(w) * (search.K1 + 1) / (bag.count(w) + norm)
                       for w in set(bags[query]) & set(bag))

        expected = sorted(((-score(bag), i) for i, bag in enumerate(bags)))[:5]
        own = sorted((r["rank"], r["score"]) for r in found if r.query_id == query)
        assert [s for _, s in own] == pytest.approx([-s for s, _ in expected if s], abs=1e-3)
    assert search.search(none, none).collect() == []


def test_search_with_only_frequent_words_finds_the_right_documents(spark):
    # Of 300 texts, 200 hold each word; those that hold it most often come first.
    docs = table(spark, [(i, " ".join(["often"] * (i % 3) + ["usual"] * (i % 5 and 1) + [f"r{i}"] * 3)) for i in range(300)])
    queries = table(spark, [(1000, "often"), (1001, "usual often"), (1002, "unknown")])
    found = search.search(docs, queries, best=4).collect()
    ranked = {query: [r.doc_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] for query in (1000, 1001, 1002)}
    assert ranked == {1000: [5, 20, 35, 50], 1001: [2, 8, 11, 14], 1002: []}


def test_a_shard_answers_many_queries_at_once():
    """Made-up word numbers, some in most documents; two documents are equal."""
    random = np.random.default_rng(6)
    vectors = [np.unique(random.zipf(1.3, random.integers(1, 80)) % 500, return_counts=True) for _ in range(300)]
    vectors[200] = vectors[100]
    shard = search.Shard(list(range(300)), vectors, 40.0)
    queries = [(terms, 1 + 1 / (1.0 + terms)) for terms, _ in vectors[:150]] + [(np.array([900]), np.array([1.0]))]
    found = list(shard.search(queries, 7))
    assert len(found) == len(queries) and len(found[-1][0]) == 0

    def score(query, vector):
        weights, (terms, counts) = dict(zip(*query)), vector
        norm = search.K1 * (1 - search.B + search.B * counts.sum() / 40)
        return sum(weights.get(t, 0) * n * (search.K1 + 1) / (n + norm) for t, n in zip(terms, counts))

    for query, (_, scores) in zip(queries, found):
        best = sorted((score(query, vector) for vector in vectors), reverse=True)[:7]
        assert scores == pytest.approx([s for s in best if s], abs=1e-4)
    assert found[100][0][:2].tolist() == [100, 200]


def test_archives_are_read_by_a_task_a_range(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", prose(i, 200)) for i in range(60)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.with_revisits(pages), str(tmp_path / "warc"))
    read = warc.read_archives(archives, 2000)
    assert read.select("record_id").distinct().count() == 60
    assert read.select(F.spark_partition_id()).distinct().count() > 8


def test_archives_store_equal_pages_once(spark, tmp_path):
    long = "<p>é" + prose(1, 400)
    pages = spark.createDataFrame([(1, "http://a.example/1", long), (2, "http://a.example/ 2", long), (3, None, long), (4, "u", None),
                                   (5, "u", ""), (6, "u", "short"), (7, "u", "short")], "page_id long, url string, html string")
    archives = warc.write_archives(warc.with_revisits(pages), str(tmp_path / "warc"))
    for size in (warc.RANGE_BYTES, 100):
        found = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(archives, size).collect()}
        assert len(found) == 7 and [found[i].warc_type for i in (1, 2, 3, 6)] == ["revisit", "revisit", "response", "response"]
        assert found[1].refers_to == "urn:page:3" and found[3].payload.decode() == long and found[4].payload == b""
        assert {found[i].payload_bytes for i in (1, 2, 3)} == {len(long.encode())} and len({found[i].payload_digest for i in (1, 2, 3)}) == 1


def test_pseudonyms_keep_formats_and_round_trip(spark, odd):
    # Made-up values of each format.
    text = ("jo.doe7@mail.example.com +1 (017) 555-7713, 4539 5787 6362 1486, 97.51.17.173 2024-02-29 29/02/2024 123-45-6789 "
            "DE89 3704 0044 0532 0130 00 token = \"1beb58b8af68854f0e01b4ad40cdbb6a\"")
    names, back = pseudonyms.Pseudonyms(b"key"), pseudonyms.Pseudonyms(b"key", restore=True)
    changed, count = names.replace(text)
    assert count == 9 and not set(changed.split()) & (set(text.split()) - {"token", "="}) - {"+1", "00"}
    assert back.replace(changed)[0] == text and names.replace(changed)[1] == 9
    assert names.replace("4539-5787-6362-1486")[0].replace("-", " ") in changed
    same = "300.1.1.1 1234567890123456 2023-02-30 v1.2.3 page 12345"
    assert names.replace(same) == (same, 0)
    assert sorted(names.permute(i, 50, "x") for i in range(50)) == list(range(50))
    kept = odd.select("text", pseudonyms.pseudonymiser("k")("text")["text"].alias("new")).collect()
    assert all(r.text == r.new for r in kept)


def test_pseudonyms_do_not_depend_on_the_values_beside():
    # Made-up values, each followed by every other and by plain numbers.
    values = ["+1 (826) 555-4081", "+44 20 7946 0958", "(826) 555-4081", "4539 5787 6362 1486", "4539-5787-6362-1486", "4539578763621486",
              "3782 822463 10005", "45 39 57 87 63 62 14 86", "190.137.223.204", "2024-02-29", "123-45-6789", "BE68 5390 0754 7034"]
    names, back = pseudonyms.Pseudonyms(b"key"), pseudonyms.Pseudonyms(b"key", restore=True)
    alone = {value: names.replace(value)[0] for value in values} | {number: number for number in ("7", "123", "12/27", "2024", "12345")}
    assert all(alone[value] != value for value in values)
    for first in alone:
        for second in alone:
            changed = names.replace(f"{first} {second}")[0]
            assert changed == f"{alone[first]} {alone[second]}" and back.replace(changed)[0] == f"{first} {second}"


def test_pseudonyms_leave_dates_of_mixed_separators():
    names = pseudonyms.Pseudonyms(b"key")
    assert names.replace("1/2.2020 and 1.2/2020") == ("1/2.2020 and 1.2/2020", 0)
    assert names.replace("1/2/2020 and 1.2.2020")[1] == 2


def test_pseudonyms_of_secrets_without_digits():
    # A made-up password.
    text = "password = CorrectHorseBatteryStaple"
    names = pseudonyms.Pseudonyms(b"key")
    changed, count = names.replace(text)
    assert count == 1 and changed != text and names.replace(text + " 7")[0] == changed + " 7"


@pytest.mark.parametrize("length", [16, 159, 160, 161, 400, 3_600, 100_000])
def test_pseudonyms_of_long_secrets_change_throughout(length):
    # A made-up secret and a made-up address of the same length.
    value = "".join(np.random.default_rng(length).choice(list("0123456789abcdef"), length))
    names, back = pseudonyms.Pseudonyms(b"key"), pseudonyms.Pseudonyms(b"key", restore=True)
    for text, start in ((f"token={value}", 6), (f"{value}@mail.example.com", 0)):
        changed, count = names.replace(text)
        new = changed[start:start + length]
        assert count == 1 and len(changed) == len(text) and back.replace(changed)[0] == text
        assert all(new[i:i + 16] != value[i:i + 16] for i in range(0, length - 15, 16))


def test_line_cleaning_counts_and_drops(spark, odd, none):
    import re
    from collections import Counter

    body = "\n".join(prose(i, 20) for i in range(5))
    docs = table(spark, [(20, body + "\nHome | News | About | Login\nAccept cookies"), (21, "a b c " * 40), (22, body.replace(" ", " | "))])
    found = {r.doc_id: r for r in line_cleaning.clean_lines(docs).collect()}
    assert found[20].kept and found[20].clean_text == body
    assert found[21].base_failed and found[21].n_repeat_words == 120 and not found[22].kept
    for r in line_cleaning.clean_lines(odd.where("doc_id IS NOT NULL")).collect():
        text = dict(ODD)[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert line_cleaning.clean_lines(none).collect() == []
