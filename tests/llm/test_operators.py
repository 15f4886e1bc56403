"""Each operator against a plain version of its rule, an exact round trip or held-out data, on rows made up here.

The texts are random syllables, so that nothing repeats unless a test repeats it.
"""

from __future__ import annotations

import gzip
import math
import os
import random
import re
import textwrap
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from trestle.llm import chunk_dedup, context_tree, hnsw, html_content, line_quality, mixing, order_minhash, packing, quotes, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, `_row` int"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    made = ["".join(r.choice(["ta", "ren", "ko", "mil", "su", "dor", "ve", "lin"]) for _ in range(r.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 12]).capitalize() + "." for i in range(0, words, 12))


def docs(spark, texts, sources=None):
    """Documents with these texts, and columns whose names clash with those that the operators make."""
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t ", "one", prose(1, 400), prose(1, 400), "é ß " * 300, "a" * 70_000]


def test_line_quality_equals_plain_counts(spark):
    texts = [*ODD, prose(2, 80) + "\n" + prose(2, 80), "Home | News | Shop\n" * 40, "A& b# c$ " * 50, "x y z x y z w"]
    for row in line_quality.line_quality(docs(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert row.kept == (row.doc_id in (4, 5))


def test_wrapped_prose_verse_and_lists_stay_and_menus_go(spark):
    words = prose(21, 180).replace("\n", " ").lower().split(" ")
    wrapped = textwrap.fill(" ".join(words).replace(". ", " and cookies "), 75)
    verse = "\n".join(x.strip(".") + ("." if i % 4 == 3 else "") for i, x in enumerate(prose(22, 192).split("\n")))
    items = "\n".join(f"{i}. {' '.join(words[i * 4:i * 4 + 4])}" for i in range(40))
    menu = "\n".join(" ".join(words[i * 5:i * 5 + 5]).title().replace(".", "") for i in range(30))
    given = [wrapped, verse, items, menu, wrapped + "\nContact\n" + "Share this on our site"]
    got = {r.doc_id: r for r in line_quality.line_quality(docs(spark, given)).collect()}
    assert [got[i].cleaned == given[i] for i in range(4)] == [True, True, True, False]
    assert [got[i].kept for i in range(5)] == [True, True, True, False, True]
    assert got[4].cleaned == wrapped and got[4].n_lines_removed == 2


def test_failing_lines_go_and_other_columns_stay(spark):
    rows = line_quality.keep_good_lines(docs(spark, [prose(3, 120) + "\nShare this on our site!", None])).collect()
    assert [(r.text, r.n_chars, r.score) for r in rows] == [(prose(3, 120), len(prose(3, 120)), "x")]


def test_main_text_without_furniture(spark):
    page = lambda main, label: f'<nav><a href="/">home</a></nav><div class="post"{label}><h1>Top</h1><p>{main}</p></div><div class="comments"><p>{main}</p></div><footer>legal</footer>'
    weights = html_content.fit([page(prose(i, 40), f' {html_content.LABEL}="1"') for i in range(40)])
    html = page("5 &lt; 6 &amp; <b>bo</b>ld<br>next", "") + "<script>no()</script>"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_content.extract(pages, weights).collect()}
    assert got == {1: ("Top 5 < 6 & bold next", 21), 2: ("", 0), 3: ("", 0)}


def test_word_counts_are_exact_and_contexts_help_on_unseen_texts(spark):
    texts = [*ODD[:4], *(prose(i, 150) for i in range(60))]
    rows = context_tree.score_texts(docs(spark, texts)).collect()
    tokens = [[*(t or "").lower().split(), "\n"] for t in texts]
    out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for t, o in zip(tokens, out) if not o for w in t)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        mine = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(mine), sum(w in counts for w in mine), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in mine), rel_tol=1e-6)
    # Against the frequencies of single bytes, known even from the unseen texts themselves, contexts save over a third.
    unseen = [r for r in rows if r.held_out and r.n_tokens > 100]
    held = Counter(b for r in unseen for b in texts[r.doc_id].lower().encode())
    single = sum(n * math.log10(n / sum(held.values())) for n in held.values())
    assert unseen and sum(r.score for r in unseen) > single * 2 / 3


def test_byte_probabilities_add_up_to_one():
    # Training saw only the first three bytes in this context; the other 253 share what is left.
    import pyarrow as pa

    grams, counts = np.arange(256, dtype=np.int64) + (65 << 8), np.array([5, 2, 1] + [0] * 253)
    table = pa.table({"part": np.zeros(256, np.int32), "key": grams, "n": counts})
    tops = context_tree._tops(table).to_pandas()
    model = context_tree._model(context_tree._short_contexts(list(tops.itertuples())))
    assert math.isclose((10 ** model(table).column("value").to_numpy()).sum(), 1, rel_tol=1e-6)


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Tokenizer.from_file(file)
    rows = packing.pack_documents(docs(spark, ODD), file).collect()
    for i, text in enumerate(ODD):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert pieces == [(s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048].tobytes())) for s in range(0, len(ids), 2048)]
    for sequence in {r.sequence_id for r in rows}:
        held = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 2048


def test_tournament_tree_finds_the_first_bin_that_fits():
    sizes = np.random.default_rng(1).integers(1, 100, 300)
    room, expected = [], {}
    for i in np.argsort(-sizes, kind="stable"):
        at = next((k for k, r in enumerate(room) if r >= sizes[i]), len(room))
        room[at:] = room[at:] or [100]
        expected[i] = (at, 100 - room[at])
        room[at] -= sizes[i]
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    assert {i: (bins[i], offsets[i]) for i in range(300)} == expected


def test_nearest_neighbours_against_all_products(spark):
    x = np.random.default_rng(2).normal(size=(1500, 16)).astype(np.float32)
    x[40:60] = x[40]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9020, [0.0] * 16), (9040, [math.nan] * 16), (9060, [None] * 16)]
    got = hnsw.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), lambda i: i % 20 == 0).collect()
    found = 0
    for q in range(0, 1500, 20):
        products = x.astype(float) @ x[q].astype(float)
        best = [i for i in np.lexsort([np.arange(1500), -np.round(products, 9)]) if i != q][:20]
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == q)
        assert [k for k, _ in mine] == list(range(1, 21))
        found += len(set(best) & {i for _, i in mine})
    assert len(got) == 75 * 20 and found >= 0.9 * len(got)


def test_mix_meets_capped_targets(spark):
    sources = [None, "b", "a", "c"]
    texts, names = zip(*((prose(i, 20 + i % 50), sources[0 if i % 10 == 0 else 1 + i % 3]) for i in range(900)))
    rows = mixing.mix_sources(docs(spark, texts, names)).collect()
    size = Counter()
    for t, s in zip(texts, names):
        size[s] += len(t.split())
    weight, target, open_ = dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), {}, {"a", "b", "c", None}
    while True:
        left = sum(size.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * size[s]}
        if not full:
            target |= share
            break
        target |= {s: 3 * size[s] for s in full}
        open_ -= full
    for s in size:
        mine = [r for r in rows if r.source == s]
        assert all(math.isclose(r.target, target[s], rel_tol=1e-9) and r.taken <= 3 * r.size for r in mine)
        assert abs(sum(r.taken for r in mine) - target[s]) <= 70


def test_near_copies_share_a_class(spark):
    base = prose(5, 300)
    near = base.replace(base.split()[150], "changed", 1)
    texts = [base, prose(6, 300), near, base, None, "", prose(7, 3), prose(7, 3).upper()]
    rows = {r.doc_id: (r.class_id, r.kept) for r in order_minhash.near_duplicates(docs(spark, texts)).collect()}
    assert rows == {0: (0, True), 1: (1, True), 2: (0, False), 3: (0, False), 4: (4, True), 5: (4, False), 6: (6, True), 7: (6, False)}


@pytest.mark.parametrize("load", [2048, 60])
def test_near_copies_equal_all_pairs(spark, monkeypatch, load):
    """Chains and clusters of edited texts, in one task or dealt into lots that hold a part of them."""
    monkeypatch.setattr(order_minhash, "LOAD", load)
    r, texts = random.Random(4), []
    for family in range(8):
        words = prose(100 + family, 150).split()
        for _ in range(40 if family else 120):
            edited = list(words)
            for _ in range(r.choice([0, 1, 3, 8])):
                edited[r.randrange(len(edited))] = f"new{r.random()}"
            texts.append(" ".join(edited))
            if r.random() < 0.2:
                words = edited
    r.shuffle(texts)
    shingled = []
    for text in texts:
        words, seen = text.lower().split(), Counter()
        shingled.append([])
        for k in range(len(words) - 4):
            shingle = tuple(words[k : k + 5])
            shingled[-1].append((shingle, seen[shingle]))
            seen[shingle] += 1
    sets = [set(x) for x in shingled]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if group[i] != group[j] and common >= 0.8 * len(sets[i] | sets[j]) - 1e-9:
                least, most = sorted((group[i], group[j]))
                group = [least if g == most else g for g in group]
    got = order_minhash.near_duplicates(docs(spark, texts)).collect()
    assert {x.doc_id: x.class_id for x in got} == dict(enumerate(group)) and 20 < len(set(group)) < 400


@pytest.mark.parametrize("load", [2048, 100])
def test_near_copies_meet_among_many_texts_on_one_template(spark, monkeypatch, load):
    monkeypatch.setattr(order_minhash, "LOAD", load)
    # Any two texts have a similarity of 0.78. Every tenth one shares ten more words with its copy, which makes 0.83.
    template, own = " ".join(prose(20, 266).split()), lambda seed, n: " ".join(prose(seed, n).split())
    pages = [f"{template} {own(1000 + i, 10)} {own(3000 + i, 28)}" for i in range(600)]
    copies = {i: f"{template} {own(1000 + i, 10)} {own(5000 + i, 28)}" for i in range(0, 600, 10)}
    got = order_minhash.near_duplicates(docs(spark, [*pages, *copies.values()])).collect()
    assert {r.doc_id: r.class_id for r in got} == {**{i: i for i in range(600)}, **{600 + k: i for k, i in enumerate(copies)}}


def test_repeated_passage_goes_from_the_later_text(spark):
    passage = prose(8, 70).replace("\n", " ")
    texts = [f"{prose(9, 60)} {passage} {prose(10, 60)}", f"{prose(11, 77)} {passage} {prose(12, 40)}", prose(13, 200), None]
    source = docs(spark, texts)
    assert {(r.doc_id, r.first_id) for r in chunk_dedup.repeated_passages(source).collect()} == {(1, 0)}
    left = {r.doc_id: r.text for r in chunk_dedup.remove_repeats(source).collect()}
    assert [left[i] for i in (0, 2, 3)] == [texts[i] for i in (0, 2, 3)]
    assert left[1].startswith(prose(11, 77)) and left[1].endswith(prose(12, 40))
    assert len(left[1]) < len(texts[1]) - len(passage) / 2


def test_phrases_of_different_texts_are_no_passage(spark):
    # Each part of the last text's middle stands in some earlier text, but none has more than 100 bytes of it in a row.
    middle = prose(30, 60).replace("\n", " ")[:400]
    texts = [f"{prose(100 + i, 60)} {middle[i : i + 100]} {prose(600 + i, 60)}" for i in range(0, 301, 6)]
    texts.append(f"{prose(31, 60)} {middle} {prose(32, 60)}")
    source = docs(spark, texts)
    assert {r.doc_id for r in chunk_dedup.repeated_passages(source).collect()} <= set(range(len(texts) - 1))
    assert {r.doc_id: r.text for r in chunk_dedup.remove_repeats(source).collect()}[len(texts) - 1] == texts[-1]


def test_repeated_passage_without_spaces_goes(spark):
    r = random.Random(70)
    signs = lambda n: "".join(chr(r.randint(0x4E00, 0x9FA5)) for _ in range(n))
    passage, before, after = signs(200), signs(100), signs(100)
    texts = [signs(100) + passage + signs(100), before + passage + after]
    left = {r.doc_id: r.text for r in chunk_dedup.remove_repeats(docs(spark, texts)).collect()}
    assert left[0] == texts[0] and left[1].startswith(before) and left[1].endswith(after)
    assert len(left[1]) < 300


def test_archives_store_equal_payloads_once(spark, tmp_path):
    rows = [(3, "u3", "same ü"), (1, "u1", "same ü"), (2, "u\r\n2", None), (4, "u4", ""), (1, "u1", "same ü")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = f"{tmp_path}/archive"
    warc.write_archives(warc.page_records(pages), path)
    got = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, path).collect())
    assert got == [(1, 7, "response", None), (1, 7, "revisit", 1), (2, 0, "response", None), (3, 7, "revisit", 1), (4, 0, "revisit", 2)]
    stored = warc.read_archives(spark, path).where("record_type = 'response'").collect()
    assert sorted(bytes(r.payload) for r in stored) == [b"", "same ü".encode()]

    # A copy with one letter of a payload changed for the test.
    os.mkdir(f"{tmp_path}/damaged")
    for name in os.listdir(path):
        if name.endswith(".warc.gz"):
            with gzip.open(f"{path}/{name}") as f, open(f"{tmp_path}/damaged/{name[:-3]}", "wb") as copy:
                copy.write(f.read().replace(b"same", b"sane"))
    assert warc.read_archives(spark, f"{tmp_path}/damaged", payload="false").count() == 5
    with pytest.raises(Exception, match="is damaged"):
        warc.archived_pages(spark, f"{tmp_path}/damaged").collect()


def test_conversation_from_nested_quotes(spark):
    rows = [
        (1, 10, "Shall we meet?"),
        (2, 20, "Yes, at noon.\n\nOn Monday, someone wrote:\n> Shall we\n> meet?"),
        (3, 30, "Fine.\n> Yes, at noon.\n>> Shall we meet?"),
        (4, 40, "Other matter"),
        (5, 50, "> nobody wrote this\nReally?"),
        (6, None, None),
        (7, 70, "Other matter\n> Other matter"),
    ]
    got = quotes.conversations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    thread = [(r.conversation_id, r.depth, r.message_id, r.parent_id, r.text) for r in got]
    assert thread[:3] == [(1, 0, 1, None, "Shall we meet?"), (1, 1, 2, 1, "Yes, at noon."), (1, 2, 3, 2, "Fine.")]
    assert [t[:4] for t in thread[3:]] == [(4, 0, 4, None), (4, 1, 7, 4), (5, 0, 5, None), (6, 0, 6, None)]


def test_common_phrases_do_not_choose_the_parent(spark):
    """Made-up mails of two conversations at the same time, with the same signature and short answers."""
    plan, price = "The bridge opens in spring if the steel arrives.", "Copper costs more than it did a year ago."
    rows = [
        (1, 1, f"{plan}\n\nThanks!"),
        (2, 2, f"{price}\n\nThanks!"),
        (3, 3, f"Good.\n> {plan}\n>\n> Thanks!"),
        (4, 4, f"Good.\n> {price}\n>\n> Thanks!"),
        (5, 5, f"So be it.\n> Good.\n>> {plan}\n>>\n>> Thanks!"),
        (6, 6, "A\u0001\u0002b \u0002 c"),
        (7, 7, "Odd.\n> a\u0001\u0002b \u0002 c"),
    ]
    got = quotes.conversations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: None, 7: 6}


def test_no_messages_give_no_conversations(spark):
    assert quotes.conversations(spark.createDataFrame([], "message_id long, sent long, text string")).count() == 0


@pytest.mark.parametrize("operator", [
    line_quality.line_quality, line_quality.keep_good_lines, context_tree.score_texts, mixing.mix_sources, mixing.repeat_to_weights,
    order_minhash.near_duplicates, order_minhash.keep_one_of_each, chunk_dedup.repeated_passages, chunk_dedup.remove_repeats,
])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(docs(spark, ["x"]).where("false")).count() == 0


def test_distinct_words_are_encoded_once_and_few_at_a_time():
    asked = []

    class Lengths:
        """A tokenizer whose ids are the lengths of words."""

        def encode_batch_fast(self, words, add_special_tokens):
            asked.append(len(words))
            return [SimpleNamespace(ids=[len(w)] * 2) for w in words]

    encoder = packing.WordIds.__new__(packing.WordIds)
    encoder.tokenizer, encoder.known = Lengths(), {}
    words = [str(n) for n in range(25_000)]
    ids = [x.tolist() for x in encoder.of(pa.array([" ".join(words), None, "7  7\n123"]), 1)]
    assert ids == [[len(w) for w in words for _ in "ab"] + [1], [1], [1, 1, 1, 1, 3, 3, 1]]
    assert sum(asked) == 25_000 and max(asked) <= 10_000


def test_case_and_marks_do_not_make_more_words_to_encode():
    encoder = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "The cat, the CAT.\nTHE cat (The Cat)"
    assert [x.tolist() for x in encoder.of(pa.array([text]), 1)] == [[*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]]
    assert set(encoder.known) == {b"the", b"cat", b",", b".", b"(the", b")"}


def test_words_in_small_letters_keep_the_ids_of_the_whole_text():
    encoder = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made up: accents that exist only on small letters, letters that grow or shrink, marks that look like endings.
    parts = ["J̌", "T̈", "İ", "K", "'S", "'re", "--'s", "don't", "A1", "<|endoftext|>", "<|ENDOFTEXT|>", "̸", "\xa0", " ", "\n", ".", "The"]
    for seed in range(300):
        texts = ["".join(np.random.default_rng([seed, i]).choice(parts, 12)) for i in range(3)]
        expected = [[*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts]
        assert [x.tolist() for x in encoder.of(pa.array(texts), 1)] == expected


def test_tokenizers_that_tell_case_or_keep_marks_get_whole_words(tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"?": 0, "The": 1, "the": 2, "the,": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    encoder = packing.WordIds(str(tmp_path / "words.json"))
    assert [x.tolist() for x in encoder.of(pa.array(["The the, the\nTHE"]), 9)] == [[1, 3, 2, 0, 9]]
