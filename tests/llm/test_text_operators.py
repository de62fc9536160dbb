"""Operators against brute force, exact round trips and held-out labels, on small invented rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pyspark.sql import Row
from pyspark.sql import functions as F

from chainlens.llm import (
    bpe_automaton,
    compression_quality,
    grouped_packing,
    main_text,
    perplexity,
    shared_passages,
    simhash,
    spot_signatures,
    token_matrix,
    toxicity,
)
from chainlens.llm.tokens import read_vocabulary, tokenizer_file

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, _row int"
WORDS = "river stone market paper winter garden letter window the of and to a in is it silver copper marble".split()


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "", ",", ".", "\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: ordinary and odd ones, with columns whose names clash with results."""
    shared = prose(1000, 60)
    texts = [prose(i, 80) for i in range(30)] + [f"{prose(50 + i, 20)} {shared} {prose(70 + i, 15)}" for i in range(5)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", " \n\t", "a", "é😀 x" * 90, "ab " * 900, prose(5, 9000)]
    rows = [(i, t, ["en", "de", None][i % 3], "s", len(t or ""), "kept", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def rows_of(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeated_words_match_a_window_count():
    rnd = random.Random(1)
    for _ in range(50):
        words = [rnd.choice("abc") for _ in range(rnd.randrange(12))]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert perplexity.repeated_words(words) == len(covered)


def test_sequence_model_probabilities_sum_to_one():
    model = perplexity.SequenceModel(*np.unique(perplexity.sequences(prose(1, 3000)), return_counts=True))
    for context in (perplexity.sequences("the river")[-1], perplexity.sequences("zzz")[-1]):
        numbers = context % perplexity.ALPHABET**3 * perplexity.ALPHABET + np.arange(perplexity.ALPHABET)
        assert np.exp(model.log_probabilities(numbers)).sum() == pytest.approx(1, abs=0.02)


def test_sequences_are_counted_by_text(monkeypatch):
    monkeypatch.setattr(perplexity, "BYTES_AT_ONCE", 400)
    monkeypatch.setattr(perplexity, "HELD", 300)
    texts = [(["en", "de"][i % 2], t) for i, t in enumerate([prose(1, 9), prose(2, 300), None, "", *(prose(i, 30) for i in range(20)), "é😀 x" * 90])]
    batch = pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*texts)], ["language", "text"])
    times, having = Counter(), Counter()
    for part in perplexity._count([batch]):
        for language, sequence, n, with_it in zip(*(c.to_pylist() for c in part.columns)):
            times[language, sequence] += n
            having[language, sequence] += with_it
    each = [Counter((language, int(s)) for s in perplexity.sequences(t)) for language, t in texts]
    assert times == sum(each, Counter()) and having == Counter(k for c in each for k in c)


@pytest.fixture(scope="module")
def cyrillic(spark):
    """Made-up Cyrillic prose, and as the last a text in which every letter is replaced by the one eight places on."""
    letters = dict(zip("abcdefghijklmnopqrstuvwxyz", map(chr, range(0x430, 0x44A))))
    texts = [prose(i, 90).translate(str.maketrans(letters)) for i in range(40)]
    texts.append("".join(chr(ord(c) + 8) if c > "\u0400" else c for c in texts[0]))
    return spark.createDataFrame([(i, t, "ru") for i, t in enumerate(texts)], "doc_id long, text string, lang string")


def test_letters_of_every_alphabet_count(cyrillic):
    judged = rows_of(perplexity.judge(cyrillic))
    assert sum(judged[i].kept for i in range(40)) >= 36 and not judged[40].kept and not judged[40].base_failed


def test_pipeline_drops_junk_of_every_alphabet(spark, cyrillic):
    import corpus_pipeline

    kept = {r.doc_id for r in corpus_pipeline.quality_rules(spark, cyrillic, "").collect()}
    assert len(kept) >= 36 and 40 not in kept


def test_quality_rules(documents, none):
    got = rows_of(perplexity.judge(documents))
    assert len(got) == documents.count() and got[38].base_failed and got[38].n_words == 0 and not got[43].kept
    assert sum(got[i].kept for i in range(30)) >= 28
    assert perplexity.judge(none).count() == 0


@pytest.mark.parametrize("together", [shared_passages.TOGETHER, 500])
def test_removed_passages_match_brute_force(documents, none, monkeypatch, together):
    monkeypatch.setattr(shared_passages, "TOGETHER", together)
    texts = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    size = shared_passages.WINDOW
    starts = Counter(t[i : i + size] for t in texts.values() for i in range(len(t) - size + 1))
    got = rows_of(shared_passages.remove_repeats(documents, keep=["doc_id"]))
    for doc, text in texts.items():
        gone = np.zeros(len(text) + 1, int)
        for i in range(len(text) - size + 1):
            if starts[text[i : i + size]] > 1:
                gone[i] += 1
                gone[i + size] -= 1
        gone = np.cumsum(gone)[: len(text)] > 0
        left = bytes(b for b, g in zip(text, gone) if not g)
        assert (got[doc].n_bytes, got[doc].n_removed) == (len(text), int(gone.sum()))
        assert got[doc].n_spans == int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        assert got[doc].kept_sha256 == hashlib.sha256(left).hexdigest()
    assert shared_passages.remove_repeats(none).count() == 0


def test_common_phrase_is_split_into_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(shared_passages, "TOGETHER", 20_000)
    phrase = "All rights reserved; this made-up notice stands in every text of the test, whatever is around it, and always reads the same."
    texts = spark.createDataFrame([(i, f"{prose(i, 60)} {phrase} {prose(1000 + i, 60)}") for i in range(300)], "_row long, text string")
    pieces = shared_passages.searched_pieces(texts, shared_passages.shared_runs(texts))
    held = pieces.groupBy("anchor", "window").agg(F.sum(F.length("data")).alias("held"), F.count("*").alias("n")).collect()
    assert max(g.held or 0 for g in held) <= 20_000 and len(held) > 300 and max(g.n for g in held) < 100


def test_common_passage_is_found_in_whole_spans(spark, monkeypatch):
    monkeypatch.setattr(shared_passages, "TOGETHER", 20_000)
    passage = prose(5000, 80)
    texts = spark.createDataFrame([(i, f"{prose(i, 60)} {passage} {prose(1000 + i, 60)}") for i in range(300)], "doc_id long, text string")
    spans = shared_passages.repeated_spans(texts).select(F.size("_spans").alias("n")).collect()
    assert len(spans) == 300 and max(s.n for s in spans) < 60  # the passage has several hundred windows


def test_maximal_segments():
    assert [s[1:] for s in toxicity.segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])] == [(0, 0), (2, 2), (4, 10)]
    assert toxicity.segments([]) == [] == toxicity.segments([-1.0, -2.0])


def test_toxic_passages_are_found_wherever_they_stand():
    insults = "scoundrel rascal villain".split()  # made up, as is the text
    model = toxicity.ToxicityModel({f"{w}$": (500, 0) for w in insults} | {f"{w}$": (50, 500) for w in WORDS}, 0.1, scale=3.0)
    calm, dense = ["river"] * 40, insults
    single = [w for insult in insults for w in [insult, *calm]]
    assert [x[1:] for x in model.passages(" ".join([*single, *dense])) if x[2] > x[1]] == [(123, 125)]
    assert [x[1:] for x in model.passages(" ".join([*dense, *calm, *dense]))] == [(0, 2), (43, 45)]
    assert model.passages(" ".join(dense * 5))[0][1:] == (0, 2)


def test_chance_scale_reads_whole_texts(spark):
    model = toxicity.ToxicityModel({"river$": (0, 500), "rascal$": (500, 0)}, 0.1)
    texts = ["river " * 3000 + "rascal " * 10] * 600  # made up
    counts = toxicity.score_counts(spark.createDataFrame([(t,) for t in texts], "text string"), lambda: model)
    assert counts["n"].tolist() == [600 * 3000, 600 * 9, 600]


def labelled(spark, label: str, bad: str):
    """Made-up labelled documents in which label-dependent words or signs are mixed in."""
    rnd = random.Random(3)
    texts, labels = [], []
    for i in range(400):
        marked = i % 4 == 0
        words = prose(i, 60).split(" ")
        for _ in range(6 if marked else 0):
            words[rnd.randrange(60)] = bad
        texts.append((i, " ".join(words), "x"))
        labels.append((i, int(marked == (label == "toxic"))))
    return spark.createDataFrame(texts, "doc_id long, text string, score string"), spark.createDataFrame(labels, f"doc_id long, {label} int")


@pytest.mark.parametrize(("operator", "label", "bad"), [(toxicity, "toxic", "scoundrel"), (compression_quality, "quality", "@@##@@##@@##")])
def test_classifiers_on_held_out_labels(spark, operator, label, bad):
    documents, labels = labelled(spark, label, bad)
    model = operator.fit(documents, labels, ~operator.held_out("doc_id", 3, 1))
    got = operator.score(documents, model).join(labels, "doc_id").filter(operator.held_out("doc_id", 3, 1)).collect()
    assert len(got) > 80 and np.mean([r.predicted == r[label] for r in got]) > 0.95


@pytest.mark.parametrize(("operator", "label"), [(toxicity, "toxic"), (compression_quality, "quality")])
def test_classifiers_without_labels_or_rows(spark, documents, none, operator, label):
    labels = spark.createDataFrame([], f"doc_id long, {label} int")
    model = operator.fit(documents, labels, operator.held_out("doc_id", 3, 1))
    assert {r.score for r in operator.score(documents, model).collect()} == {0.5}
    assert operator.score(none, model).count() == 0


def test_main_text():
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><ul><li>Menu<li>More</ul></nav>"
        "<div class='ad'>Buy this, now. Buy it, today.</div><article><h1>A  title &amp; more</h1><p><b>First, a paragraph.<br>"
        "<p>Second&nbsp;one, with <i>mark</i>up.</p><p>Of.</p><div class='comments'><p>I agree, so much!</p></div></article>"
        "<aside>Other things.</aside><footer>&copy; nobody</footer></body></html>"
    )
    assert main_text.main_text(page) == "A title & more\nFirst, a paragraph.\nSecond one, with markup.\nOf."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p></p><!-- x") == ""
    assert main_text.main_text("<div><p>Loose text, here.") == "Loose text, here."


def test_main_text_is_not_lost_by_a_name():
    for opening in ('<body class="has-sidebar"><article>', "<body class=no-sidebar><div>", '<body id="menu"><article class="post comments-open">'):
        assert main_text.main_text(f"<html>{opening}<p>A text, as it stands.") == "A text, as it stands."
    assert main_text.main_text('<div class="wide Sidebar">Left, out.</div><p data-id="menu">A text, as it stands.') == "A text, as it stands."


def test_main_text_follows_ratios_not_tags():
    long = [f"Paragraph {i} of the story goes on, with clauses, for a good while; it ends here, at last." for i in range(8)]
    story = "".join(f"<p>{t}</p>" for t in long)
    assert main_text.main_text(f"<body><div>{story}</div><article><a>Read this next</a></article>") == "\n".join(long)
    assert main_text.main_text(f"<body><article><h1>Title</h1><div>{story}</div><section>Tags: a</section></article>") == "\n".join(["Title", *long])


def check_packing(lengths: dict[int, int], plan, capacity: int) -> int:
    held: dict[int, list[tuple[int, int]]] = {}
    ranks: Counter = Counter()
    for length, rank, number, first, offset in plan.placed:
        assert rank == ranks[length]
        ranks[length] += number
        for s in range(first, first + number):
            held.setdefault(s, []).append((offset, length))
    assert ranks == Counter({k: v for k, v in lengths.items() if v})
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


@pytest.mark.parametrize("planner", [grouped_packing.plan, token_matrix.plan])
def test_packings_hold_every_piece_once_and_waste_little(planner):
    rng = np.random.default_rng(1)
    for capacity, number in ((10, 0), (10, 7), (64, 400), (2048, 3000)):
        lengths = Counter(rng.integers(1, capacity + 1, number).tolist())
        used = check_packing(lengths, planner(dict(lengths), capacity), capacity)
        assert used <= 1.08 * sum(k * v for k, v in lengths.items()) / capacity + 2


def test_packed_ids_are_the_tokenizers(documents, none):
    path = tokenizer_file()
    coder = Tokenizer.from_file(path)
    rows = token_matrix.matrix(documents, path, 256).collect()
    pieces = {(r.doc_id, r.piece): r for r in grouped_packing.pack(documents, path, 256).collect()}
    found: dict[int, dict[int, np.ndarray]] = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == 256
        for k, (doc, piece) in enumerate(zip(r.doc_ids, r.pieces)):
            part = ids[r.segments[k] : r.segments[k + 1]]
            found.setdefault(doc, {})[piece] = part
            assert pieces[doc, piece].ids_crc32 == zlib.crc32(part.astype("<u4"))
    for d in documents.collect():
        ids = np.concatenate([found[d.doc_id][k] for k in sorted(found[d.doc_id])]).tolist()
        assert ids == [*coder.encode(d.text or "", add_special_tokens=False).ids, 0]
    assert token_matrix.matrix(none, path).count() == grouped_packing.pack(none, path).count() == 0


def test_automaton_encodes_as_the_tokenizer(documents, none):
    path = tokenizer_file()
    coder, automaton = Tokenizer.from_file(path), bpe_automaton.Coder(*read_vocabulary(path))
    odd = ["aaaaaaaaaaaaa", "<|endoftext|> x<|endoftext|>", "  a  b\n\n c\t\n", "don't I'll'x", "٣٤ x²½\x85b", " ".join(map(chr, range(32, 9000, 7)))]
    for text in odd + [r.text or "" for r in documents.collect()]:
        ids = coder.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == ids and automaton.decode(ids).decode() == text
    assert bpe_automaton.add_token_digests(none, path).count() == 0


def test_fingerprint_comparison(documents, none):
    got = rows_of(spot_signatures.compare_with_edits(documents))
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert got.keys() == texts.keys()
    assert got[0].fingerprint == got[35].fingerprint != got[1].fingerprint
    for doc, text in texts.items():
        following, third = texts[doc - 1 if doc else max(texts)], len(text) // 3
        assert got[doc].edited_sha256 == hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest()
    assert np.mean([got[i].near_edited for i in range(1, 30)]) > 0.3 > 0.1 > np.mean([got[i].near_next for i in range(1, 30)])
    assert spot_signatures.compare_with_edits(none).count() == 0


@pytest.mark.parametrize("most_in_group", [20_000, 5])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, most_in_group):
    monkeypatch.setattr(simhash, "MOST_IN_GROUP", most_in_group)
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**64, 25, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (6, 300), dtype=np.uint64)
    prints = np.unique(np.r_[base, base[rng.integers(0, 25, 300)] ^ np.bitwise_or.reduce(flips[:5]), base[rng.integers(0, 25, 300)] ^ flips[5]])
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    label = np.arange(len(prints))
    while (lower := np.array([label[n].min() for n in near])).tolist() != label.tolist():
        label = lower
    found = {int(p): int(p) for p in prints}

    def root(p: int) -> int:
        while found[p] != p:
            p = found[p]
        return p

    for r in simhash.linked(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")).collect():
        a, b = root(r.src % 2**64), root(r.dst % 2**64)
        found[max(a, b)] = min(a, b)
    assert [root(int(p)) for p in prints] == [int(prints[k]) for k in label]


def test_links_keep_chains_together():
    chain = [0x0006001E001E0000, 0x0018000000000000, 0x001A000200020000, 0x001E000600060000, 0x0016000E000E0000]
    near, least = simhash.near_links(np.zeros(5, np.int64), np.array(chain, np.uint64))
    assert sorted(near.tolist()) == sorted(chain[1:]) and set(least.tolist()) == {chain[0]}


def test_near_duplicate_groups(documents, none):
    got = rows_of(simhash.group(documents))
    assert got[35].component_id == got[36].component_id == 0 and got[5].component_id == 5
    assert got[38].fingerprint == "0" * 16 and got[40].component_id == 38
    assert simhash.group(none).count() == 0


def test_pipeline_stages_keep_columns_and_clean_text(spark, documents, tmp_path):
    import corpus_pipeline

    _, labels = labelled(spark, "quality", "@@##@@")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, documents, str(tmp_path))
        assert kept.columns == documents.columns
        ids = {r.doc_id for r in kept.collect()}
        assert len(ids & set(range(2, 30))) >= 26, name
    assert corpus_pipeline.run(spark, str(tmp_path)).columns[-2:] == ["sequence_id", "offset"]


def test_one_row_of_every_near_duplicate_group_stays(spark):
    import corpus_pipeline

    a, b, c, d = (prose(i, 80) for i in range(4))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, d), (1, c)]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in [(None, a), (None, b), (1, c), (1, d)])


def test_each_row_meets_the_facts_of_its_language_once(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 990, 'en', 'xx') as language")
    facts = spark.createDataFrame([("en", 1.5), ("de", 2.5)], "language string, middle double")
    joined = perplexity.join_language(rows, facts, F.col("id")).collect()
    assert sorted((r["id"], r["middle"]) for r in joined) == sorted((i, 1.5 if i < 990 else None) for i in range(1000))
