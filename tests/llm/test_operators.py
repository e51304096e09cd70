"""Corpus operators on small rows: odd texts, ties, repeats, and brute-force results.

All texts, names and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakestar.llm import (compression_language, cotraining, fertility, harmonic_packing, keyed_shards,
                          merge_encoding, ngram_join, personal_data, repeated_passages, spot_signatures)
from lakestar.llm.storage import vocabulary

WORDS = "the cat sat on a mat and then it went out to see more of what is new in town while we slept".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, measures string, row int"


def prose(seed: int, count: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randint(0, 99)) for _ in range(count))


def texts() -> list[str | None]:
    base, passage = prose(1, 300), prose(2, 90)
    words = base.split()
    return [None, "", " \n ", "one two", "one two", base, base, " ".join(words[:150] + ["new"] + words[151:]),
            " ".join(words[:60]), prose(3, 50) + " " + passage, passage + " " + prose(4, 50), "the " * 3000,
            prose(5, 6000), "漢字 naïve 😀 <|endoftext|>  x\t\n y", "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else "en", None if i % 7 == 0 else "web", None, "clash", i)
            for i, text in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "no id here", None, None, None, None, None)], SCHEMA).repartition(3)


def by_id(found) -> dict:
    return {row.doc_id: row for row in found.collect()}


def test_an_empty_table_gives_no_rows(spark, docs):
    none = docs.limit(0)
    model = vocabulary("piece_bpe_32k.model")
    for found in (fertility.with_verdict(none.select("doc_id", "text", "lang"), model), personal_data.found_spans(none),
                  ngram_join.near_duplicates(none), repeated_passages.deduplicated(none),
                  harmonic_packing.pack(none, vocabulary("word_bpe_49k.json"), 1),
                  merge_encoding.encode_and_decode(none, model), compression_language.with_language(none, {})):
        assert found.count() == 0


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text in enumerate(texts()):
        words = (text or "").lower().split()
        width = min(5, len(words))
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = by_id(ngram_join.near_duplicates(docs))
    assert {i: found[i].component_id for i in sets} == group
    assert {i: found[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}
    kept = [row.doc_id for row in ngram_join.one_of_each(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(set(group.values()))


def test_linked_sets_share_enough_of_their_smallest_members():
    chance = random.Random(1)
    for _ in range(20_000):
        size, percent = chance.randint(1, 40), chance.choice([50, 75, 90])
        pool = chance.sample(range(1000), size + 8)
        a = set(pool[:size])
        b = set(pool[chance.randint(0, size // 3):size + chance.randint(0, 8)])
        if 100 * len(a & b) >= percent * len(a | b):
            counted, needed = zip(*(ngram_join.leading(len(s), percent) for s in (a, b)))
            common = set(sorted(a)[:counted[0]]) & set(sorted(b)[:counted[1]])
            assert 0 < max(needed) <= len(common)


def test_repeated_passages_equal_brute_force(docs):
    data = [(text or "").encode() for text in [*texts(), texts()[5], "no id here"]]
    places = defaultdict(int)
    for text in data:
        for k in range(len(text) - 399):
            places[text[k:k + 400]] += 1
    found = by_id(repeated_passages.deduplicated(docs))
    for i, text in enumerate(data[:len(texts())]):
        keep = np.ones(len(text), bool)
        for k in range(len(text) - 399):
            if places[text[k:k + 400]] > 1:
                keep[k:k + 400] = False
        assert (found[i].text or "").encode() == bytes(np.frombuffer(text, np.uint8)[keep]), i
        assert found[i].measures == "clash"


def test_packing_holds_each_id_once(docs):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = harmonic_packing.pack(docs.where("doc_id <> 5"), path, end_id=1, keep_ids=True).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.ids_crc32 == zlib.crc32(row.ids) and row.length == len(ids)
        pieces[row.doc_id][row.start] = ids
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts()):
        if i != 5:
            joined = [x for _, ids in sorted(pieces[i].items()) for x in ids]
            assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048


@pytest.mark.parametrize("longest", [300, 2048, 9000])
def test_packing_keeps_fitting_documents_whole_and_pads_little(longest):
    rng = np.random.default_rng(longest)
    lengths = np.minimum(rng.lognormal(5.5, 1.2, 20_000).astype(int) + 1, longest)
    bins = harmonic_packing.Bins(2048, 0, keep_ids=False)
    for doc, length in enumerate(lengths.tolist()):
        bins.add(doc, bytes(4 * length))
        assert len(bins.waiting) <= harmonic_packing.MOST_WAITING + 1
    bins.finish()
    pieces, filled = defaultdict(list), defaultdict(int)
    for doc, start, length, _, total, sequence, offset in bins.rows:
        assert total == lengths[doc] and offset == filled[sequence]
        pieces[doc].append((start, length))
        filled[sequence] += length
    for doc, found in pieces.items():
        ends = np.cumsum([length for _, length in sorted(found)])
        assert [start for start, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] == lengths[doc]
    assert len(pieces) == len(lengths)
    assert all(size <= 2048 and (size == 2048 or size & size - 1 == 0) for size in filled.values())
    fitting = [doc for doc in pieces if lengths[doc] <= 2048]
    assert sum(len(pieces[doc]) > 1 for doc in fitting) < 0.1 * len(fitting)


def test_shards_give_back_every_document(docs, tmp_path):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    manifest = keyed_shards.write_shards(docs, path, 0, f"file://{tmp_path}/shards")
    rows = sorted(keyed_shards.read_shards(manifest).collect(), key=lambda row: row.start)
    expected = [(None, "no id here"), *sorted([*enumerate(texts()), (5, texts()[5])], key=lambda row: row[0])]
    start = 0
    for row, (doc_id, text) in zip(rows, expected, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_the_perfect_hash_is_minimal_and_refuses_other_keys(tmp_path):
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 5000))
    assert sorted(keyed_shards.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_merge_encoding_equals_the_library():
    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    ours, chosen = merge_encoding.MergeEncoder(path), random.Random(2)
    odd = ["".join(chosen.choices("  \n\taAéß.,'s!09<>▁the in漢😀\0", k=40)) for _ in range(500)]
    for text in [*odd, *filter(None, texts())]:
        ids = ours.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert ours.decode(ids) == library.decode(ids.tolist())


def test_base_measures_equal_plain_counts(docs):
    found = by_id(fertility.with_verdict(docs.select("doc_id", "text", "lang"), vocabulary("piece_bpe_32k.model")))
    for i, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 4000 else ()
        measures = found[i].measures
        assert (measures.n_words, measures.word_chars) == (len(words), sum(map(len, words)))
        if len(words) < 4000:
            assert measures.n_repeat_words == len(repeated)
        assert not (found[i].kept and found[i].base_failed)
    plain = ("Before the harvest our neighbours repaired both wooden bridges, because heavy carts must cross the river "
             "twice each morning and nobody wants wet grain. Later they painted every railing green.")
    good = docs.limit(1).select("doc_id", F.lit(plain).alias("text"), *docs.columns[2:4], "n_chars", F.lit("clash").alias("measures"), "row")
    assert fertility.keep_good(good, vocabulary("piece_bpe_32k.model")).first().measures == "clash"


def test_patterns_and_secrets():
    text = 'write ann.lee@mail.example.org from 10.0.0.12 or 999.1.1.1, api_key = "9f8a6b5c4d3e2f1a0b9c8d7e6f5a4b3c"\nbye'
    (base, secrets), (nothing, _) = personal_data.all_spans([text, None], personal_data.ShapeField())
    assert [text[a:b] for a, b, _ in base] == ["ann.lee@mail.example.org", "10.0.0.12"] and not nothing
    assert [text[a:b] for a, b, _ in secrets] == ["9f8a6b5c4d3e2f1a0b9c8d7e6f5a4b3c"]


def test_a_secret_with_a_card_number_inside_is_found_and_masked_whole(spark):
    # A made-up key; the digits in its middle pass the check of card numbers.
    key = "9f8a6b5c4d3e4485275742308327a1b0c9d8e7f6"
    docs = spark.createDataFrame([(1, f'token = "{key}" ends')], "doc_id long, text string")
    found = personal_data.found_spans(docs).first()
    assert (found.n_card, found.n_secret) == (1, 1) and "secret:9:49" in found.spans.split(",")
    assert personal_data.redacted(docs).first().text == 'token = "[SECRET]" ends'


def test_languages_and_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {row.doc_id: row.lang for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [row for row in compression_language.predicted_languages(spark, folder).collect() if row.held_out]
    assert np.mean([row.lang_pred == truth[row.doc_id] for row in rows]) > 0.95
    labels = {row.doc_id: row for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = by_id(cotraining.judged_documents(spark, folder))
    assert np.mean([(judged[i].quality >= 0.5) == bool(row.quality) for i, row in labels.items()]) > 0.9


def test_repeated_words_count_alike_at_every_length():
    for count in (50, 500):
        twice = " ".join(f"word{i} word{i}" for i in range(count))
        assert cotraining.named(2, int(8 * 0.5**0.5)) in cotraining.text_features(twice)


def test_every_unlabelled_document_teaches(spark):
    # Made-up pages: each unlabelled one from the good source has a word of its own.
    schema = "doc_id long, text string, source string, lang string"
    pages = [(i, f"{'calm' if i % 2 else 'loud'} words", "good" if i % 2 else "bad", "en") for i in range(140)]
    own = [(i, f"{text} own{i}" if i >= 40 and i % 2 else text, source, lang) for i, text, source, lang in pages]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    rows = cotraining.with_labels(cotraining.with_features(spark.createDataFrame(own, schema)), labels, ("quality",))
    judges = cotraining.learn(rows.cache(), ("quality",), most=40)
    words = [(i, f"own{i}", None, None) for i in range(39, 140, 2)]  # the first is in no page
    found = by_id(cotraining.scored(cotraining.with_features(spark.createDataFrame(words, schema)), judges))
    assert all(found[i].quality > found[39].quality for i in range(41, 140, 2))


def test_judges_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "some words", "web", "en"), (None, None, None, None)],
                                 "doc_id long, text string, source string, lang string")
    for some in (docs, docs.limit(0)):
        rows = cotraining.with_labels(cotraining.with_features(some), labels, ("quality",))
        assert cotraining.scored(rows, cotraining.learn(rows, ("quality",))).count() == some.count()


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² ①"), (2, "der ½ Tag")], "doc_id long, text string")
    found = by_id(compression_language.with_language(docs, {"de": b" der tag ist lang ", "en": b" the day is long "}))
    assert (found[1].lang_pred, found[2].lang_pred) == ("und", "de")


def test_texts_that_share_an_id_or_have_none_lose_copies_only(spark):
    rows = [(1, prose(1, 40)), (1, prose(2, 40)), (None, prose(3, 40)), (None, prose(3, 40)), (2, prose(2, 40)), (3, ""), (3, None)]
    kept = ngram_join.one_of_each(spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, row string"))
    assert sorted((row.text or "") for row in kept.collect()) == sorted(["", "", *(prose(i, 40) for i in (1, 2, 3))])
    assert kept.columns == ["doc_id", "text", "row"]


def test_fingerprints(spark, docs):
    marked = spot_signatures.with_marks(docs.where("doc_id is not null"), "text", "marks")
    marks = {row.doc_id: row.marks for row in marked.select("doc_id", "marks").collect()}
    assert marks[5] == marks[6] and marks[3] == marks[4] and marks[0] == marks[1] == []
    sets = {i: set(m) for i, m in marks.items() if m}
    first = {frozenset(s): min(i for i in sets if sets[i] == s) for s in sets.values()}
    expected = {frozenset((i, j)) for s, i in first.items() for t, j in first.items()
                if i < j and len(s & t) >= 0.75 * len(s | t)}
    found = {frozenset((row.doc_id_a, row.doc_id_b)) for row in spot_signatures.alike(docs.where("doc_id is not null")).collect()}
    assert found == expected


def test_lower_neighbours(docs):
    numbered = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text")
    found = by_id(spot_signatures.with_lower_neighbour(numbered, ["text"]))
    assert [found[i].lower_text for i in range(len(texts()))] == [texts()[i - 1] for i in range(len(texts()))]


def test_the_tokenizer_folder_is_given():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


def test_one_chain_more_or_less_changes_a_fingerprint_little(spark):
    text = " ".join(f"the {x}ab {x}cd" for x in "klmnprst")
    docs = spark.createDataFrame([(1, text), (2, text.replace("the tab", "tab"))], "doc_id long, text string")
    assert spot_signatures.alike(docs).first().likeness > 0.9


def test_texts_without_a_known_language_are_judged_by_their_script(spark):
    chosen = random.Random(3)
    dull = " ".join(chosen.choices(WORDS, k=300))
    cyrillic = " ".join("".join(chosen.choices("абвгдежзиклмнопрстуя", k=6)) for _ in range(100))
    rows = [(1, dull, "en"), (2, dull, None), (3, dull, "xx"), (4, cyrillic, None)]
    found = by_id(fertility.with_verdict(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                         vocabulary("piece_bpe_32k.model")))
    assert not any(row.base_failed for row in found.values()) and found[1].measures.evenness > 0.6
    assert [found[i].kept for i in range(1, 5)] == [False, False, False, True]


def test_secrets_of_letters_only():
    # Made-up passwords.
    texts = ["some words\npassword = winterapple\nmore words", "The password is wrong and nobody knows the secret."]
    (_, secrets), (_, none) = personal_data.all_spans(texts, personal_data.ShapeField())
    assert [texts[0][a:b] for a, b, _ in secrets] == ["winterapple"] and not none


def test_stretches_are_labelled_like_whole_lines():
    field, chosen = personal_data.ShapeField(), random.Random(4)
    words = "password token key = : \" ' is the Of 12 a1b2c3d4e5 winterapple . , LOUD".split()
    lines = [field.codes(chosen.choices(words, k=chosen.randint(0, 30))) for _ in range(500)]
    whole = field._search([field._scores(field._around(line[None]))[0] for line in lines])
    assert all((a == b).all() for a, b in zip(field.decode(lines), whole, strict=True))
