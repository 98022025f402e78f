"""Corpus operators against brute force, on small texts made up for the tests."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from graphloom.llm import decontamination, jaccard_join, language, language_model, line_dedup, packing, quality_model, quality_rules, substring_dedup

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, n int, n_lines string, words string, lang string"


def _texts():
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("aeioustrnäé") for _ in range(draw.randint(2, 8)))
    base = [" ".join(word() for _ in range(60)) for _ in range(12)]
    shared = "A line that many of the documents hold, word for word, over and over"
    texts = [b + ("\n" + shared if k % 2 else "") for k, b in enumerate(base * 2)]
    texts += [t.replace(t.split(" ")[30], "changed", 1) for t in base[:5]]
    return [*texts, base[0] + " " + base[1], None, "", " \n\t ", "Word", "two words", "A b İΣ 1234 !?", ("x" * 120 + " ") * 40, "  two  blanks <|endoftext|> end "]


TEXTS = dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "other", "other", "any") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def test_contamination_equals_word_by_word_search(spark, docs, no_docs):
    items = [(1, " ".join(TEXTS[3].split(" ")[20:35])), (2, "TWO words"), (3, None), (4, "!!"), (10, TEXTS[4].upper()), (11, "two Words")]
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), block_rows=20)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))
    for row in found.collect():
        own, hit, ids = words(TEXTS[row.doc_id]), set(), set()
        for item, text in items:
            w = words(text)
            size = min(10, len(w))
            for i in range(len(w) - size + 1 if w else 0):
                for j in range(len(own) - size + 1):
                    if own[j : j + size] == w[i : i + size]:
                        hit |= set(range(j, j + size))
                        ids.add(str(item))
        assert (row.n_words, row["items"]) == (len(own), sorted(ids))
        assert {k for s in row.spans for k in range(s.start, s.start + s.length)} == hit
    assert found.count() == len(TEXTS)
    assert decontamination.find_contamination(no_docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("index_bytes", [1 << 20, 1])
def test_repeated_lines_go_but_from_the_last_document(docs, no_docs, index_bytes, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 1 if index_bytes == 1 else 1 << 20)
    key = lambda line: line.strip(" \t\n\r\x0b\f").translate(FOLD)
    holders = {}
    for i, t in TEXTS.items():
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    rows = line_dedup.drop_repeated_lines(docs, min_documents=2, counts=True, index_bytes=index_bytes).collect()
    assert len(rows) == len(TEXTS) and sum(r.n_dropped for r in rows) > 20
    for row in rows:
        lines = (TEXTS[row.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 2 or max(holders[key(x)]) == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.text, row.words) == (len(lines), len(lines) - len(kept), "\n".join(kept), "other")
    assert line_dedup.drop_repeated_lines(no_docs).columns == no_docs.columns


def test_rows_of_one_id_are_one_document(spark):
    line = "A line made up for the test that is long enough to count"
    rows = spark.createDataFrame([(1, line)] * 4 + [(2, line)], "doc_id long, text string")
    assert all(r.text == line for r in line_dedup.drop_repeated_lines(rows, min_documents=5).collect())
    assert sorted(r.text for r in line_dedup.drop_repeated_lines(rows, min_documents=2).collect()) == [""] * 4 + [line]
    nameless = spark.createDataFrame([(None, line)] * 4 + [(2, line)], "doc_id long, text string")
    assert sorted(r.text for r in line_dedup.drop_repeated_lines(nameless, min_documents=5).collect()) == [""] * 4 + [line]


def test_perfect_hash_gives_every_key_its_own_slot():
    a, b = np.random.default_rng(1).integers(0, 1 << 40, (2, 5000)).astype(np.uint64)
    a[:100] = 7
    assert sorted(line_dedup.PerfectHash.build(a, b).slots(a, b)) == list(range(5000))


def test_near_copies_equal_all_pairs(docs, no_docs):
    sets = {}
    for i, t in TEXTS.items():
        w = (t or "").translate(FOLD).encode().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    root[i] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert jaccard_join.similar_documents(no_docs).count() == 0


def test_near_copies_of_one_prefix_are_linked_through_each_other(spark, monkeypatch):
    # Equal counts leave the order of shingles to their hashes, so changed ones are often outside the prefix.
    monkeypatch.setattr(jaccard_join, "shingle_counts", lambda docs: np.zeros(1 << jaccard_join.SLOT_BITS, np.int64))
    rows = []
    for k in range(0, 180, 3):
        words = [f"w{k}n{n}" for n in range(13)]
        rows += [(k, " ".join(words)), (k + 1, " ".join([*words[:-1], "last"])), (k + 2, " ".join(["first", *words[1:-1], "last"]))]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 3 for k in range(180)}


def _check_repeated_strings(rows, texts):
    rows, seen = {r.doc_id: r for r in rows}, set()
    for i, t in texts.items():
        data, gone = (t or "").encode(), np.zeros(len((t or "").encode()), bool)
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = True
        seen.update(windows)
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(data), gone.sum())
        assert rows[i].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()
        assert bytes(rows[i].kept) == bytes(np.frombuffer(data, np.uint8)[~gone])


def test_repeated_strings_equal_all_windows(docs, no_docs):
    _check_repeated_strings(substring_dedup.drop_repeated_strings(docs).collect(), TEXTS)
    assert substring_dedup.drop_repeated_strings(no_docs).count() == 0


def test_repeated_strings_in_long_texts_and_around_common_phrases(spark):
    draw = random.Random(7)
    letters = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    long, phrase = letters(600_000), "a phrase of thirty-six bytes or so.."
    texts = {0: long, 1: letters(1000) + long[262_100:262_300] + letters(90), 2: long[1:300_000] + letters(70)}
    # Neighbours of the phrase come from few letters, so it often repeats with some of them, on either side.
    texts |= {k: "".join(draw.choices("xy", k=18)) + phrase + "".join(draw.choices("xy", k=18)) for k in range(3, 900)}
    rows = list(texts.items())
    found = substring_dedup.drop_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    _check_repeated_strings(found, texts)


def test_equal_windows_are_told_apart_by_every_byte():
    data = np.frombuffer(b"".join(bytes([7] * 50) if k % 3 else bytes(7 + (k == n * 3) for n in range(50)) for k in range(150)), np.uint8)
    start, group = np.arange(150) * 50, np.arange(150) // 75
    first, seen = substring_dedup.equal_windows(data, start, group), {}
    assert first.tolist() == [seen.setdefault((g, data[s : s + 50].tobytes()), k) for k, (s, g) in enumerate(zip(start, group))]


def _ranks():
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_packing_round_trip_and_fill(docs, no_docs):
    import os

    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.tokenized_pieces(docs, _ranks(), capacity=100)
    rows = sorted(packing.pack(pieces, 100).collect(), key=lambda r: (r.sequence_id, r.offset))
    for i, t in TEXTS.items():
        ids = [x for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece) for x in r.ids]
        assert ids == [*coder.encode(t or "", add_special_tokens=False).ids, 0]
    filled = {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0) and r.length == len(r.ids)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 100 and len(filled) <= -(-sum(filled.values()) // 100) + 1
    assert packing.pack(packing.tokenized_pieces(no_docs, _ranks())).count() == 0


def test_quality_rules_count_and_judge(docs, no_docs):
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, reported=(quality_rules.word_figures, quality_rules.line_figures, quality_rules.repeat_figures)).collect()}
    for i, t in TEXTS.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        three = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        again = {k + j for k, x in enumerate(three) if three.count(x) > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\r\x0b\f")]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert (rows[i].n_symbols, rows[i].n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)))
    assert rows[0].kept and not rows[33].kept and not rows[36].kept
    assert quality_rules.apply_quality_rules(no_docs).count() == 0


def test_languages_of_held_out_texts(spark, no_docs):
    draw = random.Random(2)
    words = {"aa": "the of and with tion ing", "bb": "der die und ung keit ch", "cc": "que los ción mente para"}
    say = lambda lang: " ".join(draw.choice(words[lang].split()) for _ in range(30))
    model = language.fit_languages(spark.createDataFrame([(say(x), x) for x in words for _ in range(20)] + [(None, "aa"), ("text", None)], "text string, lang string"))
    texts = [(k, say(x), x) for k, x in enumerate(list(words) * 5)] + [(90, None, "und"), (91, "12 34", "und"), (92, "", "und")]
    found = language.identify_languages(spark.createDataFrame(texts, "doc_id int, text string, truth string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {k: truth for k, _, truth in texts}
    assert {r.lang_pred for r in language.identify_languages(spark.createDataFrame(texts, "doc_id int, text string, truth string"), language.fit_languages(no_docs.select("*"))).collect()} == {"und"}


def test_quality_model_learns_from_labels(spark, no_docs):
    draw = random.Random(3)
    rows = [(k, " ".join(draw.choice(("the", "of", "good", "text", "a")) + ("###" if k % 2 else "") for _ in range(40))) for k in range(400)]
    docs, labels = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string"), spark.createDataFrame([(k, 1 - k % 2) for k in range(300)] + [(5000, None)], "doc_id long, quality int")
    pooled = quality_model.pooled_vectors(docs, quality_model.learn_word_vectors(docs))
    scores = {r.doc_id: r.score for r in quality_model.score_quality(pooled, labels).collect()}
    assert all((scores[k] > 0.5) == (k % 2 == 0) for k in range(300, 400)) and 0 <= scores[900] <= 1
    assert {r.score for r in quality_model.score_quality(pooled, labels.where("false")).collect()} == {0.5}


def test_language_model_is_normalised_and_beats_word_counts(spark, docs, no_docs):
    text = spark.createDataFrame([(k, "one two three four five six seven " * 30) for k in range(8)], "doc_id long, text string")
    counts = language_model.count_tokens(text)
    vocabulary = language_model.share_vocabulary(counts, shared_counts=4)
    rows = language_model.score_texts(text, counts, vocabulary, language_model.train(text, vocabulary)).collect()
    assert all(r.n_tokens == r.n_known == 211 and r.train_tokens == 8 * 211 and r.score > r.base_score for r in rows)
    assert abs(rows[0].base_score - (210 * np.log10(240.5) + np.log10(8.5) - 211 * np.log10(8 * 211 + 4.5))) < 1e-6
    empty = language_model.count_tokens(no_docs)
    nothing = language_model.share_vocabulary(empty)
    assert all(r.n_known == 0 for r in language_model.score_texts(docs, empty, nothing, language_model.train(no_docs, nothing)).collect())


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    import corpus_pipeline

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(TEXTS[3].split(" ")[20:35]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {0, 1, 2} <= ids and not ids & {3, 12, 15, 30, 31, 32}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == ids


def test_pipeline_keeps_rows_without_an_id_and_one_of_repeated_rows(spark, tmp_path):
    import corpus_pipeline

    rows = [(None, TEXTS[0], "any"), (None, TEXTS[2], "any"), (7, TEXTS[4], "any"), (7, TEXTS[4], "any"), (8, None, "any")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.in_a_known_language(spark, docs, str(tmp_path))
    assert kept.count() == 4
    kept = corpus_pipeline.without_benchmark_text(spark, corpus_pipeline.without_near_copies(spark, kept, str(tmp_path)), str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, TEXTS[0]), (0, TEXTS[2]), (7, TEXTS[4])])


def test_pipeline_keeps_texts_when_no_language_is_given(docs, spark, tmp_path):
    import corpus_pipeline

    kept = corpus_pipeline.in_a_known_language(spark, docs.selectExpr("doc_id", "text", "cast(null as string) lang"), str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {i for i, t in TEXTS.items() if any(map(str.isalpha, t or ""))}
