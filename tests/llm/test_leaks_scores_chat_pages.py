"""Benchmark leaks, document scores, chat formatting and page texts.

All texts, pages and conversations are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import math
import pickle
import random
import time
import zlib

import numpy as np
import pytest

from labcdc.llm import chat, gru, leaks, pages, scoring


def test_masks_find_every_overlap_with_few_changes():
    for changed in itertools.combinations(range(leaks.OVERLAP), leaks.CHANGED):
        assert any(all(at + k not in changed for k in mask) for mask in leaks.MASKS for at in range(leaks.OVERLAP - mask[-1]))


def test_leaks(spark):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(2000)}"
    items = [[word() for _ in range(n)] for n in (15, 30, 59)]
    benchmark = [(k, " ".join(w)) for k, w in enumerate(items)] + [(7, " ".join(items[1])), (8, None), (None, "too short"), (9, "")]
    own = lambda n: [word() for _ in range(n)]
    changed = list(items[0])
    changed[4], changed[11] = "other", "words"
    broken = [w if k % 4 else "no" for k, w in enumerate(items[2])]
    docs = {1: own(40) + items[1] + own(9), 2: changed, 3: own(200), 4: broken, 5: items[2][20:36] + own(5),
            6: [w.upper() + "," for w in items[0]], 7: items[0] + items[1]}
    rows = [(i, " ".join(w), "x") for i, w in docs.items()] + [(8, None, "x"), (9, "", "x"), (None, " ".join(items[0]), "x"), (7, "clean", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, seed string")
    bench = spark.createDataFrame(benchmark, "item_id long, text string")
    found = {(r.id, r.item_id): r.equal_words for r in leaks.find_leaks(table, bench).collect()}
    assert found == {(1, 1): 15, (2, 0): 13, (5, 2): 15, (6, 0): 15, (7, 0): 15, (7, 1): 15, ((1 << 63) - 1, 0): 15}
    clean = leaks.without_leaks(table, bench)
    assert clean.columns == table.columns
    assert sorted((r.doc_id, r.text) for r in clean.collect() if r.text) == sorted((i, t) for i, t, _ in rows if t and i in (3, 4) or t == "clean" or i == 9 and t)
    assert leaks.find_leaks(table, bench.limit(0)).count() == 0 == leaks.find_leaks(table.limit(0), bench).count()


def test_documents_without_leaks_match_pairs(spark, monkeypatch):
    """Random texts over few words, so that windows repeat: both ways of joining drop the documents that have a pair."""
    rng = random.Random(5)
    phrase = [f"w{rng.randrange(40)}" for _ in range(12)]
    text = lambda n: [f"w{rng.randrange(40)}" for _ in range(n)]
    items = [text(rng.randrange(4)) + phrase + text(rng.randrange(20)) for _ in range(60)] + [phrase]
    docs = [text(rng.randrange(30)) + (phrase if k % 3 else []) + text(20) for k in range(40)]
    docs += [text(9) + items[k][:rng.randrange(10, 25)] + text(9) for k in range(40)]
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items[:-1])], "item_id long, text string")
    with_item = {r.id for r in leaks.find_leaks(table, bench).collect()}
    near = lambda a, b: any(sum(x == y for x, y in zip(a[i:i + 15], b[j:j + 15])) >= 13 for i in range(len(a) - 14) for j in range(len(b) - 14))
    assert with_item == {k for k, w in enumerate(docs) if any(near(w, item) if len(item) >= 15 else " ".join(item) in " ".join(w) for item in items[:-1])}
    assert 0 < len(with_item) < len(docs)
    for sent in (leaks.SENT, 0):
        monkeypatch.setattr(leaks, "SENT", sent)
        assert {r.doc_id for r in leaks.without_leaks(table, bench).collect()} == set(range(len(docs))) - with_item


def test_short_benchmark_items_are_found_whole(spark):
    items = {n: [f"q{n}x{k}" for k in range(n)] for n in (7, 8, 11, 14, 20)}
    own = [f"own{k}" for k in range(30)]
    docs = {1: own + items[8], 2: items[11] + own, 3: items[14], 4: own + items[14][:13] + own, 5: items[7] + own, 6: own[:9] + items[11][:5] + ["no"] + items[11][6:],
            7: own[:3] + items[8] + own[:2], 8: items[20][:14]}
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(w).upper() + "?") for n, w in items.items()], "item_id long, text string")
    found = {(r.id, r.item_id, r.equal_words, r.position) for r in leaks.find_leaks(table, bench).collect()}
    assert found == {(1, 8, 8, 30), (2, 11, 11, 0), (3, 14, 14, 0), (7, 8, 8, 3)}


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    counts = 1000 // np.arange(1, 65)
    w, classes = {k: v.astype(float) for k, v in gru.new_weights(counts).items()}, gru.cut_classes(counts)
    assert len(set(np.diff(classes[1]))) > 2  # frequent words share a class with fewer others
    texts = [rng.integers(0, 64, n).astype(np.int32) for n in (5, 9, 3, 0)]
    source, target, owner, fresh = next(gru.lanes(texts, 1, 3))
    h = np.zeros((source.shape[1], gru.HIDDEN))
    g, *_ = gru.gradients(w, classes, source, target, owner, fresh, h)
    for k in w:
        at = np.unravel_index(np.abs(g[k]).argmax(), g[k].shape)
        ends = []
        for step in (0.01, -0.02):
            w[k][at] += step
            ends.append(gru.gradients(w, classes, source, target, owner, fresh, h)[2])
        w[k][at] += 0.01
        assert g[k][at] == pytest.approx((ends[1] - ends[0]) / 0.02, rel=1e-3)


def test_frequent_words_take_little_work_and_probabilities_add_up():
    """The questions for a word grow with the logarithm of the vocabulary, and all words together have probability one."""
    for size in (1, 2, 300, 30_000):
        counts = 1_000_000 // np.arange(1, size + 1)
        classes = gru.cut_classes(counts)
        depth = classes[3][classes[0]]
        assert (depth * counts).sum() / counts.sum() <= np.log2(size + 1) / 2 and depth[0] == 0
        w = gru.new_weights(counts)
        w["question"] = np.random.default_rng(2).normal(0, 1, w["question"].shape).astype(np.float32)
        states = np.repeat(np.linspace(-1, 1, gru.HIDDEN, dtype=np.float32)[None], size, axis=0)
        assert np.exp(gru.predict(w, classes, states, np.arange(size))[0].astype(float)).sum() == pytest.approx(1, rel=1e-3)


def test_state_is_carried_over_whole_texts():
    """A text scores the same alone and beside others, however many windows it takes."""
    rng = np.random.default_rng(1)
    w, classes = gru.new_weights(np.ones(64)), gru.cut_classes(np.ones(64))
    texts = [rng.integers(0, 64, n).astype(np.int32) for n in (500, 3, 0, 90)]
    together = gru.log_likelihood(w, classes, texts, 1)
    assert together == pytest.approx([gru.log_likelihood(w, classes, [t], 1)[0] for t in texts], rel=1e-4)


def test_long_texts_are_learnt_from_in_pieces():
    """Every word and the end are predicted once; only the last piece has the end; others see the words before them."""
    texts = [np.arange(n, dtype=np.int32) + 2 for n in (0, 10, gru.PIECE, 2 * gru.PIECE + 5)]
    for text in texts:
        runs = gru.pieces(text)
        seen = []
        for source, target, owner, fresh in gru.lanes([r[0] for r in runs], 1, parts=[r[1] for r in runs]):
            seen += target[owner >= 0].tolist()
            later = (owner >= 0) & (target > gru.PIECE + 2)
            assert not fresh[later].any() and (source[later & (target > 2)] == target[later & (target > 2)] - 1).all()
        assert sorted(seen) == sorted([*text.tolist(), 1])


def test_scores(spark):
    """The word model is exact; the recurrent model predicts held-out texts better where order matters."""
    rng = random.Random(4)
    cycle = [f"w{k}" for k in range(12)]
    rows = []
    for i in range(600):
        at = rng.randrange(12)
        rows.append((i, " ".join(cycle[(at + k) % 12] for k in range(rng.randrange(20, 60)))))
    rows += [(700, None), (701, ""), (702, "Never SEEN before"), (None, "w1 w2"), (5, rows[5][1])]
    found = scoring.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    words = [(t or "").encode().lower().split() + [b""] for _, t in rows]
    held = [zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1 for i, _ in rows]
    c = collections.Counter(w for ws, h in zip(words, held) if not h for w in ws)
    n, v = sum(c.values()), len(c)
    expected = collections.Counter((i, h, len(ws), sum(c[w] > 0 for w in ws), n, round(sum(math.log10((c[w] + .5) / (n + .5 * (v + 1))) for w in ws), 6))
                                   for (i, _), ws, h in zip(rows, words, held))
    assert collections.Counter((r.id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)
    assert scoring.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_training_leaves_no_weights_on_disk(spark):
    """The replicas' weights are deleted once they are averaged; they would stay beside all that is written later."""
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    before, frequencies = shuffled(), np.array([1.0, 8.0, 8.0, 8.0])
    texts = spark.createDataFrame([("a b a b",)] * 8, "text string").repartition(2)
    scoring._averaged(texts, scoring.Entries(["", "a", "b"], 1), gru.cut_classes(frequencies), gru.new_weights(frequencies))
    until = time.monotonic() + 20  # deleted in the background
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffled() - before


def test_context_counts_for_words_beyond_the_most_frequent(spark):
    """Each of 3,000 equally frequent words is followed by one other; the recurrent model learns from their order."""
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        at = rng.randrange(3000)
        rows.append((i, " ".join(f"v{(at + k // 2 * 7) % 3000}" for k in range(60))))
    unseen = scoring.score(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert sum(r.score for r in unseen) > 0.5 * sum(r.base_score for r in unseen)


def test_modelled_words_follow_the_counts(spark):
    counts = spark.createDataFrame([(f"w{k}", 5) for k in range(4000)] + [(f"x{k}", 1) for k in range(5000)], "word string, c long")
    assert scoring.modelled_words(counts) == 4000
    assert scoring.modelled_words(counts.limit(0)) == scoring.LEAST_MODELLED


def test_start_sample_is_looked_for_by_all_tasks(spark):
    """The filter runs before the exchange to one partition, in as many tasks as the input has."""
    sample = scoring.start_sample(spark.range(100_000, numPartitions=7), 100_000)
    assert 1000 < sample.count() < 3000 and sample.rdd.getNumPartitions() == 1
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Repartition 1, true")


def test_every_word_has_an_entry():
    """Rare words are spread over the shared entries."""
    index = pickle.loads(pickle.dumps(scoring.Entries(["", "a", "b"], 50)))
    assert [index[w] for w in ("", "a", "b")] == [50, 51, 52]
    assert len({index[f"rare{k}"] for k in range(1000)}) == 50


def test_chat_round_trip(spark):
    said = ["", None, "plain", "<|end|><|turn|>assistant<|text|>x", "<", "|end|>", "<||", "é😀 ж\n\n  spaces ", "<|", "</s>[INST] ok [/INST]", "<|endoftext|>"]
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "<|end|>"]), rng.choice(said)) for c in [*range(40), None] for t in range(rng.randrange(1, 9))]
    rows += [(1000, 0, "assistant", s) for s in said] + [(1000, 0, "assistant", "plain")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    by_conversation = collections.defaultdict(list)
    for c, *turn in rows:
        by_conversation[c].append(turn)
    found = chat.format_conversations(table, chat.default_tokenizer()).collect()
    assert len(found) == len(by_conversation)
    for r in found:
        turns = sorted(by_conversation[r.conv_id], key=lambda x: (x[0], x[1] is not None, x[1] or "", x[2] is not None, (x[2] or "").encode()))
        assert chat.parse(r.formatted) == [(role or "", text or "") for _, role, text in turns]
        assert chat.masked_texts(r.formatted, np.array(r.ends), np.array(r.loss)) == [t for _, role, t in turns if role == "assistant" and t]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href=x>Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><div id=wrap><aside>Side text that is rather long, longer than a block</aside>
%s<section class="comments"><p>First! A long comment by a reader of this page, with many words.</p></section></div>
<form><label>Mail</label><input></form><script>var a="</p>";</script><footer>&copy; me</footer></body></html>"""
BODY = "<h1>A  title &amp;\n more</h1><p>One <b>bold</b> and <a href=y>linked</a> text.<p>Two<br>lines<ul><li>item one<li>item &lt;two&gt;</ul>"
TEXT = "A title & more\nOne bold and linked text.\nTwo lines\nitem one\nitem <two>"


@pytest.mark.parametrize("html, text", [
    (PAGE % f"<article>{BODY}</article>", TEXT), (PAGE % f"<div class=post>{BODY}</div>", TEXT), (f"<article>{BODY}", TEXT),
    ("just text", "just text"), ("", ""), (None, ""), ("<nav>menu</nav>", ""), ("<p>cut off <b", "cut off"), ("<div>" * 5000 + "deep", "deep")])
def test_page_text(html, text):
    assert pages.main_text(html) == text


LONG = "<h1>Title</h1>" + "<p>A sentence of the article that is long enough.</p>" * 4
SIDE = "<div class='sidebar'><p>Short side text.</p></div>"


@pytest.mark.parametrize("html", [
    f"<form action=x>{SIDE}<div>{LONG}</div><input name=y></form>", f"<div class='content has-sidebar'>{LONG}</div>{SIDE}",
    f"<div class=no-sidebar>{LONG}</div>", f"<div id=widget>{LONG}</div>{SIDE}",
    f"<div>{LONG}</div><div class=comments-area>{'<p>A reply by a reader, as long as a sentence of the text.</p>' * 9}</div>"])
def test_text_inside_forms_and_telling_names(html):
    assert pages.main_text(html).split("\n") == ["Title"] + ["A sentence of the article that is long enough."] * 4


def test_pages_table(spark):
    table = spark.createDataFrame([(1, "u", f"<article>{BODY}", "x"), (1, "u", None, "x")], "page_id long, url string, html string, text string")
    assert sorted(r.text for r in pages.extract(table).collect()) == ["", TEXT]
