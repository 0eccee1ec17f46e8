"""Text operators against brute-force versions, on small rows that include odd ones.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat, cleaning, decontaminate, jaccard, language, mixing, ordinal, passages, recurring, sharding, warc
from quarry.llm.components import connected_components
from quarry.llm.store import shared_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    draw = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    base, shared = draw(120), draw(60)
    near = [list(base) for _ in range(12)]
    for k, words in enumerate(near):
        words[10 * k % 120] = f"edit{k}"
    return [
        None, "", " \n\t", "one", "One", "two words", "a b c d e f", "same text here as there now", "same text here as there now",
        " ".join(["la"] * 300), "é ü 日本 \U0001f600 x\r\ny", *[" ".join(x) for x in near],
        " ".join(draw(50) + shared + draw(50)), " ".join(draw(20) + shared[5:] + draw(9)), " ".join(draw(30_000)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", None if i % 5 == 0 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {i: t or "" for i, t in enumerate(_texts())}


def test_components_are_named_by_their_least_node(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (3, 3), (1, 2), (20, 5), (5, 21)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    nodes = {r["node"]: r["component"] for r in found.collect() if r["node"] != r["component"]}
    assert nodes == {2: 1, 3: 1, 8: 7, 9: 7, 20: 5, 21: 5}


def test_similar_documents_match_all_pairs(docs, texts):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, least = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = {r["id"]: (r["size"], r["component"]) for r in jaccard.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in texts}


def test_recurring_passages_match_counted_windows(docs, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    found = {r["id"]: r for r in passages.remove_recurring_passages(docs).collect()}
    for i, w in words.items():
        gone = {p for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert found[i]["text"] == " ".join(x for p, x in enumerate(w) if p not in gone)


def test_copies_of_a_slice_are_gathered_apart(spark):
    def find(batch):
        for row in batch.column("row").to_pylist():
            yield np.full(50, row), np.arange(50, dtype=np.int32), np.arange(50, dtype=np.uint64) << np.uint64(58)

    rows = spark.createDataFrame([(k // 2,) for k in range(12)], "row long").repartition(3)
    dealt = rows.mapInArrow(recurring._deal(find, 4), recurring._DEALT)
    assert dealt.select("slice").distinct().count() == 12
    for fragments in (1, 4):
        found = {r["row"]: r["places"] for r in recurring.recurring_places(rows, find, fragments).collect()}
        assert found == {k: [list(range(50))] for k in range(6)}


def test_shingle_sets_equal_counted_shingles():
    texts = [None, "", "a", "a b c", "A b c d e", "a b c d e a b c d e a b c d e", "x " * 3000]
    tokens, first = jaccard.shingle_sets(pa.array(texts), 5)
    for text, start, end in zip(texts, first[:-1], first[1:]):
        found = (text or "").split()
        runs = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
        assert end - start == len(runs)
        assert list(tokens[start:end]) == sorted(set(tokens[start:end]))


def test_mix_meets_targets_and_repeats(docs, texts):
    rows = {r["id"]: r for r in mixing.mix_sources(docs).collect()}
    assert {i: r["size"] for i, r in rows.items()} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    largest = max(r["size"] for r in rows.values())
    for source in {r["source"] for r in rows.values()}:
        own = [r for r in rows.values() if r["source"] == source]
        assert own[0]["target"] <= 3 * own[0]["source_size"]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= largest
    again = {r["id"]: r["copies"] for r in mixing.mix_sources(docs.repartition(2)).collect()}
    assert again == {i: r["copies"] for i, r in rows.items()}


def test_shards_are_even_and_growth_moves_only_to_the_new_shard(spark, docs):
    folder = shared_folder(spark)
    placed = sharding.assign_shards(docs, folder, shards=3).collect()
    for shard in {r["shard"] for r in placed}:
        own = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert own == list(range(len(own)))
    sizes = {s: 1000 + s % 7 for s in range(4096)}
    before = sharding.rebalance(sizes, 24)
    after = sharding.rebalance(sizes, 25, before)
    loads = Counter()
    for slot, shard in after.items():
        loads[shard] += sizes[slot]
    assert max(loads.values()) - min(loads.values()) <= 1006
    assert sum(before[s] != after[s] for s in sizes) <= 4096 / 25 + 25
    assert sharding.read_map(spark, folder).count() == 4096


def test_log_folds_to_final_messages_and_reads_back(spark):
    control = "</s>[INST] <\\s> [\\/INST]"
    log = [
        (1, 1, "a", "message", "user", "dra"), (1, 2, "a", "edit", None, control), (1, 3, "b", "message", "assistant", ""),
        (1, 4, "b", "delta", None, "wrong"), (1, 5, "b", "regenerate", None, None), (1, 6, "b", "delta", None, "ri"),
        (1, 7, "b", "delta", None, "ght</s>"), (1, 7, "b", "delta", None, "ght</s>"), (2, 1, "a", "message", None, None),
    ]
    events = spark.createDataFrame(log, "conversation long, seq long, message string, kind string, role string, text string")
    out = chat.format_conversations(events).select("conversation", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    found = {r["conversation"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in out.collect()}
    assert found == {1: ([("user", control), ("assistant", "right</s>")], "right</s>"), 2: ([("", "")], "")}


def test_archives_read_back_with_revisits(spark):
    pages = [(3, "http://a/ b", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "http://c", None), (4, "http://d", "é" * 100_000)]
    folder = shared_folder(spark)
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert (found[3]["record_type"], found[3]["refers_to"], found[3]["payload_bytes"]) == ("revisit", 1, 11)
    assert {i: bytes(found[i]["payload"]) for i in (1, 2, 4)} == {1: b"<p>same</p>", 2: b"", 4: ("é" * 100_000).encode()}


def test_line_cleaning_measures_and_verdict(spark):
    good = "\n".join(" ".join(f"Word{k}x{j}" for j in range(9)) + "." for k in range(12))
    menu = "\n".join(f"Home {k} | Shop {k} | About {k} | Help {k}" for k in range(12))
    rows = spark.createDataFrame([(1, good), (2, menu), (3, None), (4, good + "\n" + good)], "doc_id long, text string")
    found = {r["id"]: r for r in cleaning.clean_lines(rows).collect()}
    assert {i: (r["base_failed"], r["kept"]) for i, r in found.items()} == {1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False)}
    assert found[1]["text"] == good and found[2]["text"] == "" and found[4]["n_dup_lines"] == 12


def test_lines_and_windows_with_similar_hashes_are_no_repeats(spark):
    # Words made up so that the hashes of both lines, and of both windows, begin with the same 40 bits.
    lines, windows = "w2537751\nw2934462", "w776505 b c w2446438 b c"
    rows = spark.createDataFrame([(1, lines), (2, windows), (3, windows + " w776505 b c"), (4, lines + "\nw2537751")], "doc_id long, text string")
    found = {r["id"]: (r["n_dup_lines"], r["n_repeat_words"]) for r in cleaning.clean_lines(rows).collect()}
    assert found == {1: (0, 0), 2: (0, 0), 3: (0, 6), 4: (1, 0)}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    say = lambda syllables: " ".join("".join(rng.choices(syllables, k=2)) for _ in range(60))
    kinds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"]}
    known = [(n, say(s), n) for n, s in kinds.items() for _ in range(30)]
    model = language.fit_language_model(spark.createDataFrame(known + [("x", None, "aa"), ("y", "zz", None)], "doc_id string, text string, lang string"))
    new = [("1", say(kinds["aa"])), ("2", say(kinds["bb"])), ("3", None), ("4", "12 - ?")]
    found = language.identify_languages(spark.createDataFrame(new, "doc_id string, text string"), model).collect()
    assert {r["id"]: r["language"] for r in found} == {"1": "aa", "2": "bb", "3": "und", "4": "und"}


def test_grades_of_held_out_texts(spark):
    rng = random.Random(6)
    plain = lambda: [f"w{rng.randrange(80)}" for _ in range(60)]
    make = {2: lambda: " ".join(plain()), 1: lambda: " ".join(w + "$$$" for w in plain()), 0: lambda: " ".join(plain() + ["vile"] * 3)}
    rows = [(10 * k + g, make[g](), g) for k in range(60) for g in make]
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = ordinal.fit_grades(rated.drop("grade"), rated.drop("text"))
    assert list(model.thresholds) == sorted(model.thresholds)
    new = spark.createDataFrame([(g, make[g](), g == 2) for g in make for _ in range(20)] + [(9, None, False)], "doc_id long, text string, good boolean")
    assert ordinal.grade_documents(new, model).where("kept <> good").count() <= 2


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(7)
    items = [" ".join(f"b{rng.randrange(500)}" for _ in range(30)) for _ in range(20)]
    edited = []
    for item in items:
        words = item.split()
        for k in rng.sample(range(30), 4):
            words[k] = "other"
        edited.append("some text before. " + " ".join(words).upper() + ", and after")
    docs = spark.createDataFrame(list(enumerate(edited)) + [(98, None), (99, "clean text " * 40)], "doc_id long, text string")
    tests = spark.createDataFrame([*enumerate(items), (50, None), (51, "...")], "item_id long, text string")
    found = {(r["id"], r["item_id"]) for r in decontaminate.find_contamination(docs, tests).collect()}
    assert found <= {(k, k) for k in range(20)} and len(found) >= 19


@pytest.mark.parametrize(("length", "percent"), [(400, 80), (59, 60)])
def test_items_with_all_allowed_edits_are_found(spark, length, percent):
    rng = random.Random(8)
    items = [[f"b{rng.randrange(5000)}" for _ in range(length)] for _ in range(40)]
    edited = []
    for item in items:
        places = set(rng.sample(range(length), length * (100 - percent) // 100))
        edited.append("text before " + " ".join("other" if k in places else w for k, w in enumerate(item)) + " and after")
    docs = spark.createDataFrame(list(enumerate(edited)), "doc_id long, text string")
    tests = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    found = {(r["id"], r["item_id"]) for r in decontaminate.find_contamination(docs, tests, percent=percent).collect()}
    assert found <= {(k, k) for k in range(40)} and len(found) >= 38


@pytest.mark.parametrize("operator", [jaccard.similar_documents, passages.remove_recurring_passages, mixing.mix_sources, cleaning.clean_lines])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_lines_are_judged_by_the_sentence_marks_of_their_script():
    # Made-up menus and sentences; a line with fewer than three words is never unpunctuated.
    menus = ["Главная Новости Погода Спорт", "首页 新闻 体育 天气", "Inicio Música Canción Menú", "Startseite Menü Café é"]
    prose = [
        "Сегодня в городе шёл дождь…", "今天 下雨 了。", "क्या यह ठीक है।", "هل هذا صحيح تماما؟", "Er sagte leise „ja“", "วันนี้ ฝน ตก ที่นี่", "𝒜 𝒜 𝒜 end.",
        "今天下雨了。我们在家。",
    ]
    found = cleaning.judge(pa.array(menus + prose))
    assert [lost > 0 for lost in found["n_lost_words"].tolist()] == [True] * len(menus) + [False] * len(prose)


def test_line_measures_equal_a_plain_count():
    rng = random.Random(12)
    parts = ["a", "b", "é", "语", "#x", "|", "<b>", "$", "𝒜.", "\u00a0", " ", "  ", "\t", "\n", "\n", "\r\n", "\x0b"]
    texts = ["", "\n\n", "a", None] + ["".join(p + rng.choice(["", " "]) for p in rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    found = cleaning.judge(pa.array([t or "" for t in texts]))
    for k, text in enumerate(t or "" for t in texts):
        split = WORD.findall(text)
        windows = Counter(zip(split, split[1:], split[2:]))
        repeated = {i + j for i, w in enumerate(zip(split, split[1:], split[2:])) if windows[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(split), sum(map(len, split)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        got = tuple(int(found[c][k]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == want, text
