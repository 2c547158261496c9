"""Text operators against plain Python on small invented rows, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from cohortkit.llm import (
    byte_bpe,
    components,
    decontamination,
    language,
    line_dedup,
    page_text,
    quality_rules,
    simhash,
    surrogates,
    warc,
)

random.seed(5)
VOCABULARY = "the of and river stone light walks under old house near green water runs every morning with small boats".split()
ODD_TEXTS = [None, "", " \n\t ", "one", "é" * 40, "a b\r\n\r\nc", "x" * 5000]


def prose(n: int) -> str:
    return " ".join(random.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, shared passages and odd texts."""
    base = [prose(random.randrange(5, 120)) for _ in range(40)]
    shared = prose(30)
    lines = ["\n".join(prose(6) for _ in range(6)) for _ in range(5)]
    mixed = [f"{prose(10)} {shared} {prose(10)}" for _ in range(5)]
    return base + base[:6] + mixed + lines + [f"{prose(4)}\n{x}\n{prose(4)}" for x in lines] + ODD_TEXTS


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", "extra") for i, t in enumerate(texts)]
    rows += [(0, texts[0], "en", "s0", "again"), (None, "no id here", None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, fp string")
    return frame.repartition(4)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id = -1")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_quality_statistics(docs, texts):
    got = by_id(quality_rules.judge_quality(docs))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_rejects_outliers_only(spark):
    words = lambda: " ".join("".join(random.choice("abcdeilmnorst") for _ in range(random.randrange(2, 9))) for _ in range(90))
    rows = [(i, words(), "en", "a") for i in range(300)]
    rows += [(i, re.sub(" ", "### ", words()), "en", "a") for i in range(300, 330)]
    got = by_id(quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all(got[i]["kept"] == (i < 300) for i in got)


def test_quality_rejects_junk_that_fills_much_of_a_group(spark):
    """Invented words; 40% of the group is ridden with symbols."""
    words = lambda: " ".join("".join(random.choice("abcdeilmnorst") for _ in range(random.randrange(2, 9))) for _ in range(90))
    rows = [(i, words() if i < 300 else re.sub(" ", "### ", words()), "en", "a") for i in range(500)]
    got = by_id(quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all(got[i]["kept"] == (i < 300) for i in got)


def test_quality_verdicts_do_not_depend_on_ids(spark):
    """Invented words: a good text without an id, and a bad one that shares a good one's id."""
    good = [" ".join(f"{random.choice(VOCABULARY)}{random.choice('abcdefgh')}" for _ in range(90)) for _ in range(2)]
    rows = [(None, good[0], None, "a"), (1, good[1], "en", None), (1, "short", "en", None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r["text"] for r in corpus_pipeline.drop_low_quality(spark, docs, "").collect()) == sorted(good)


def test_line_windows(docs, texts):
    got = {(r["doc_id"], r["text"]) for r in line_dedup.remove_repeated_lines(docs).collect()}
    blanks, seen, expected = " \t\x0b\x0c\r", set(), set()
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        filled = [k for k, x in enumerate(lines) if x.strip(blanks)]
        gone = set()
        for a, b, c in zip(filled, filled[1:], filled[2:]):
            key = tuple(lines[k].strip(blanks) for k in (a, b, c))
            gone |= set(range(a, c + 1)) if key in seen else set()
            seen.add(key)
        expected.add((i, "\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else text))
    assert got == expected | {(None, "no id here")}


def test_simhash_groups(docs, texts):
    got = by_id(simhash.near_duplicate_groups(docs))
    prints = {i: simhash.simhash(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: got[i]["component_id"] for i in prints} == group
    kept = simhash.keep_one_per_group(docs).select("doc_id").collect()
    assert sorted(r[0] for r in kept if r[0] is not None) == sorted(set(group.values()))
    assert sum(r[0] is None for r in kept) == 1


def test_dense_fingerprints_link_without_pairs(spark):
    """300 fingerprints within a few bits of each other, and as many random ones."""
    centre = random.getrandbits(64)
    near = {centre ^ (1 << a) ^ (1 << b) ^ (1 << c) for a in range(40, 64) for b in range(6) for c in range(8, 10)}
    prints = sorted(near | {random.getrandbits(64) for _ in range(300)})
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fp long")
    labels = {r["node"]: r["component"] for r in components.component_labels(simhash.near_links(nodes)).collect()}
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert all(labels.get(i, i) == root(i) for i in range(len(prints)))


def test_thresholds_meet_the_pigeonhole_sum():
    assert sorted(simhash.allocate_thresholds([[1, 50, 99], [1, 50, 99], [1, 50, 99]])) == [0, 0, 0]
    assert simhash.allocate_thresholds([[1, 2, 3], [1e6, 1e6, 1e6], [1e6, 1e6, 1e6]]) == [2, -1, -1]


def test_chain_of_links_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (201, 200)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.component_labels(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {200: 200, 201: 200}


def test_benchmark_leaks(spark, docs, texts):
    items = [(k, prose(n) + ". " + prose(5)) for k, n in enumerate((8, 30, 50))] + [(8, None), (9, ""), (10, "the"), (1, None)]
    held = [(1000 + k, f"{prose(200)} {t.upper()} {prose(90)}") for k, t in items[:3]]
    frame = docs.select("doc_id", "text").unionByName(spark.createDataFrame(held, "doc_id long, text string"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(frame, bench).collect()}
    assert found == {(1000, 0), (1001, 1), (1002, 2)}
    left = {r["doc_id"] for r in decontamination.without_leaks(frame, bench).select("doc_id").collect()}
    assert left == {None, *range(len(texts))}


def test_short_answers_must_stand_as_a_whole(spark):
    question = prose(40) + "? "
    bench = spark.createDataFrame([(1, question + "In the year 1912.")], "item_id long, text string")
    texts = {1: question + "in the YEAR, 1912", 2: question + "In the summer of 1912.", 3: question + prose(30), 4: "In the year 1912."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert [r["doc_id"] for r in decontamination.find_leaks(docs, bench).collect()] == [1]


def test_block_max_search_finds_what_exhaustive_scoring_finds():
    index = decontamination.ItemIndex([(k, prose(random.randrange(6, 40))) for k in range(90)])
    for _ in range(60):
        terms = random.sample(range(len(index.lists)), 60)
        score = Counter()
        for t in terms:
            score.update(dict(zip(index.lists[t], index.impacts[t])))
        assert index.search(terms) == sorted(n for n, s in score.items() if s >= 1)


def test_byte_bpe_equals_the_tokenizer_library(docs, texts):
    ranks = byte_bpe.read_vocabulary()
    pairs = (line.split() for line in ranks.splitlines())
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )
    encoded = byte_bpe.encode_documents(docs, ranks).withColumn("back", byte_bpe.decode_column("token_ids", ranks))
    for i, r in by_id(encoded.where("doc_id is not null")).items():
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == library.encode_ordinary(texts[i] or "")
        assert bytes(r["back"]).decode() == (texts[i] or "")
    bpe = byte_bpe.codec(ranks)
    for _ in range(3000):
        text = "".join(random.choice("ab the  \n\t éß中🎉01aaaee's.,!=-/") for _ in range(random.randrange(1, 50)))
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_tokens_are_decoded_where_they_are_encoded(docs, monkeypatch):
    """One Python step does both, a few texts at a time, null and empty texts included."""
    monkeypatch.setattr(byte_bpe, "TEXTS_AT_ONCE", 3)
    both = byte_bpe.encode_documents(docs, byte_bpe.read_vocabulary(), decode=True)
    rows = both.select("text", "decoded", "token_ids", "n_tokens").collect()
    assert all(bytes(r["decoded"]).decode() == (r["text"] or "") and len(r["token_ids"]) == 4 * r["n_tokens"] for r in rows)
    plan = both._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_languages_are_told_apart(spark):
    """Two invented languages with different syllables."""
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["scht", "ern", "ung", "eff"]}
    word = lambda lang: "".join(random.choice(syllables[lang]) for _ in range(random.randrange(1, 4)))
    rows = [(i, " ".join(word(lang) for _ in range(12)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ranks = byte_bpe.read_vocabulary()
    languages, tables = language.learn_piece_probabilities(frame.where("doc_id < 100"), ranks)
    odd = spark.createDataFrame([(900 + i, t, None) for i, t in enumerate([None, "", "12 34 !"])], frame.schema)
    got = by_id(language.identify_languages(frame.where("doc_id >= 100").unionByName(odd), languages, tables, ranks))
    assert all(got[i]["lang_pred"] == ("aa", "bb")[i % 2] for i in range(100, 200))
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0.0) for i in range(900, 903))
    none, empty = language.learn_piece_probabilities(frame.where("doc_id < 0"), ranks)
    assert {r["lang_pred"] for r in language.identify_languages(frame, none, empty, ranks).collect()} == {"und"}


def test_forward_pass_sums_all_segmentations():
    matcher = language.PieceMatcher([b" ", b"a", b"b", b" a", b"ab", b" ab"])
    p = [0.1, 0.2, 0.1, 0.3, 0.2, 0.1]
    total = p[0] * p[1] * p[2] + p[3] * p[2] + p[0] * p[4] + p[5]
    got = language.word_log_likelihoods(matcher, [b"ab", b"b" * 100, b"ab"], np.array([p, p]).T)
    assert got == pytest.approx(np.log([[total] * 2, [p[0] * p[2] ** 100] * 2, [total] * 2]))
    counts = language.expected_counts(matcher, [b"ab", b"b"], np.array([3, 2]), np.array(p))
    assert counts[5] == pytest.approx(3 * p[5] / total)
    assert counts[0] == pytest.approx(3 * (p[0] * p[1] * p[2] + p[0] * p[4]) / total + 2)


@pytest.mark.parametrize("size", [58, 59, 60, 61, 700, 5000])
def test_words_of_any_length_are_summed_whole(size):
    """Against a plain recursion in logarithms, for random letters without a space."""
    pieces = {b" ": 0.1, b"a": 0.2, b"b": 0.1, b" a": 0.1, b"ab": 0.2, b"bba": 0.2, b"abab": 0.1}
    matcher, p = language.PieceMatcher(list(pieces)), np.array(list(pieces.values()))
    word = bytes(random.Random(size).choices(b"ab", k=size))
    text, sums = b" " + word, [0.0]
    for end in range(1, size + 2):
        sums.append(np.logaddexp.reduce([sums[end - len(x)] + np.log(w) for x, w in pieces.items() if text[:end].endswith(x)]))
    assert language.word_log_likelihoods(matcher, [b"ab", word], p[:, None])[1, 0] == pytest.approx(sums[-1])
    counts = language.expected_counts(matcher, [word], np.array([1]), p)
    assert sum(n * len(x) for n, x in zip(counts, pieces)) == pytest.approx(size + 1)


PAGE = """<html><head><title>T</title><script>if (a < b) "</div>"</script></head><body><header>Site</header>
<div class="menu-1"><a href=/>Home</a><a href=/x>More</a></div>
<div class="post-{n}"><h2>Title &amp; more</h2><p>First   part<br>goes on {n}.<p>Second <b>part</b> with enough words to count.
<aside>Aside</aside><div class="comments">Nice!</div></div><div class="cookie-notice">We use cookies</div><footer>End</footer></body></html>"""


def test_pages(spark):
    """Invented pages of one host, a short one with more text outside its post, and odd ones."""
    pages = [(n, "http://www.h.example/a", PAGE.replace("{n}", str(n))) for n in range(5)]
    short = '<body><div class="post-9"><p>Short.</div><div class="other"><p>' + "Longer text elsewhere on the page. " * 3 + "</div>"
    rows = pages + [(5, "http://h.example/b", short), (6, None, None), (7, "x", ""), (8, "", "plain &lt;text&gt;"), (9, "http://h.example", "<p")]
    got = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r["page_id"]: r["text"] for r in got}
    assert text[3] == "Title & more\n\nFirst part goes on 3.\n\nSecond part with enough words to count."
    assert (text[5], text[6], text[7], text[8]) == ("Short.", "", "", "plain <text>")


@pytest.mark.parametrize(
    "start",
    [
        '<body class="overflow-hidden"><div>',
        '<body><div aria-hidden="false">',
        '<body><div class="content has-sidebar">',
        '<body><div class="no-comments">',
        '<body><form id="page"><div>',
        '<body><div class="widget">',
    ],
)
def test_layout_classes_do_not_hide_an_article(start):
    """Invented page whose wrapper is named after what stands beside it."""
    page = start + '<h1>Title</h1><p>Some text of the article.</p></div><div hidden>No</div><p style="display: none">No</p><div class="sidebar">No</div>'
    path = page_text.best_container(page_text.containers(page)).path
    assert page_text.page_text(page, path) == page_text.page_text(page, None) == "Title\n\nSome text of the article."


@pytest.mark.parametrize("outer", ["article", "main", 'div class="post"'])
def test_titles_and_leads_stay_with_their_article(outer):
    """Invented page whose longest part is a container of its own inside the article."""
    tag = outer.split()[0]
    title = '<header><h1><a href="/a">Title</a></h1></header>' if tag != "div" else '<h1><a href="/a">Title</a></h1>'
    body = "A long text of many words. " * 20
    page = f'<body><ul><li><a href="/">Home</a></li></ul><{outer}>{title}<p>Lead.</p><div class="body"><p>{body}</p></div></{tag}><div>© Firm</div></body>'
    whole = f"Title\n\nLead.\n\n{body.strip()}"
    best = page_text.best_container(page_text.containers(page))
    assert "\n\n".join(best.blocks) == whole
    assert page_text.page_text(page, best.path + "/div.body") == whole


def test_archives(spark, tmp_path):
    """Invented payloads; equal ones of 1000 bytes and more become revisits."""
    long, short = "ü" * 700, "<p>short</p>"
    rows = [(1, "http://a/\r\nX: y", long), (2, "u", long), (3, None, short), (4, "u", short), (5, "u", None), (6, "u", "z" * 1000), (None, "u", "q")]
    warc.write_archives(spark.createDataFrame(rows * 1, "page_id long, url string, html string"), str(tmp_path / "a"))
    got = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {1: ("revisit", 2)} | {k: ("response", None) for k in range(2, 7)}
    assert got[1]["payload_digest"] == hashlib.sha1(long.encode()).hexdigest()
    assert bytes(got[2]["payload"]).decode() == long and got[5]["payload_bytes"] == 0


@pytest.mark.parametrize("limits", [(20, 10**9), (1000, 3000)])
def test_archives_end_at_their_limits(spark, tmp_path, limits):
    """Invented pages in one task; each archive can be read alone."""
    rows = [(i, f"u{i}", f"page {i} " + prose(20)) for i in range(300)] + [(7, "again", "z" * 1000), (400, "u", "z" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "a"), *limits)
    files = [p.read_bytes() for p in (tmp_path / "a").glob("part-*")]
    found = [(h["warc-target-uri"], h["warc-type"], block.decode()) for f in files for h, block in warc.read_archive(f)]
    assert len(files) > 10 and max(map(len, files)) < 100_000
    kinds = {"again": "revisit"}
    assert sorted(found) == sorted((u, kinds.get(u, "response"), "" if u in kinds else html) for _, u, html in rows)


def test_damaged_archives_are_refused():
    import struct

    import zstandard

    record = warc.record_bytes(1, "u", b"body", hashlib.sha1(b"body").hexdigest(), None)
    pack = zstandard.ZstdCompressor().compress
    samples = [(f"record {i} of a page " * 9 + str(i * i)).encode() for i in range(300)]
    dictionary = zstandard.train_dictionary(2000, samples)
    lead = struct.pack("<II", warc.DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes()
    whole = lead + zstandard.ZstdCompressor(dict_data=dictionary).compress(record) + warc.SEPARATOR
    assert [block for _, block in warc.read_archive(whole)] == [b"body"]
    for bad in (whole[:-12], b"junkjunk" + whole, pack(record[:-1]), pack(b"HTTP\r\n\r\n\r\n\r\n"), pack(record + record)):
        with pytest.raises((warc.DamagedArchive, zstandard.ZstdError)):
            list(warc.read_archive(bad))


def test_surrogates(spark):
    """Made-up personal data in several forms; no real person or account."""
    rows = [
        ("Mrs Anna Smith wrote; Mr. Smith called +44 20 7946 0958 or (020) 7946-0958.",),
        ("Mail ann@firm.com, ANN@FIRM.COM or bob@firm.com from 10.1.2.3.",),
        ("Nothing here: 12 apples.",), ("",), (None,),
    ]
    frame = spark.createDataFrame(rows, "text string")
    got = [r["text"] for r in surrogates.replace_entities(frame, "key").collect()]
    assert got[2:] == ["Nothing here: 12 apples.", "", None]
    first = re.fullmatch(r"Mrs (\w+) (\w+) wrote; Mr\. (\w+) called \+44 (\d\d) (\d{4}) (\d{4}) or \(\d(\d\d)\) (\d{4})-(\d{4})\.", got[0])
    assert first[1] in surrogates.GIVEN_NAMES[False, True] and first[2] == first[3] != "Smith" and first.groups()[3:6] == first.groups()[6:]
    second = re.fullmatch(r"Mail (\S+)@(\S+), (\S+) or (\S+) from (\d+\.\d+\.\d+\.\d+)\.", got[1])
    assert f"{second[1]}@{second[2]}".lower() == second[3].lower() != second[4].lower()
    assert not re.search("ann@|bob@|firm|7946|10.1.2.3", " ".join(got[:2]), re.I)


def test_any_entity_finds_what_the_single_patterns_find(spark):
    """Made-up entities of every kind, at word starts and glued to letters, digits and signs."""
    entities = ["ann@firm.com", "sk-" + "aB3" * 6, "0a" * 16, "Token=abc123", "DE02 1203 0000 0000 2020 51", "10.1.2.3", "4111 1111 1111 1111", "(020) 7946-0958"]
    entities += ["+442079460958", "123-45-6789", "Élodie van der Berg", "Mrs O'Neill", "Юлия Петрова", "12", "(", "+", ""]
    around = ["", " ", "x", "Z", "é", "7", "-", "(", "+", ".", "_", "@", "'", "ж", "xyz ", "\n"]
    rows = [(f"{a}{e}{b}",) for e in entities for a in around for b in around] + [(None,)]
    found = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    plain = "|".join(p.removeprefix(r"(?=\p{Lu})") for p in surrogates.PATTERNS.values())
    both = spark.createDataFrame(rows, "text string").select("text", found(surrogates.ANY_ENTITY).alias("new"), found(plain).alias("plain"))
    assert both.where("size(plain) > 0").count() > 1000
    assert both.where("not (new <=> plain)").collect() == []


def test_clashing_surrogates_are_drawn_again(spark):
    """Two-letter mailboxes: more entities than can all get different first surrogates."""
    mails = spark.createDataFrame([(f"{a}{b}@x.example",) for a in "bcdfghjk" for b in "bcdfghjk"], "mention string")
    drawn = surrogates.redrawn_entities(mails, "key").collect()
    assert drawn and all(r["draw"] > 0 for r in drawn)
    text = mails.select(F.concat_ws(" ", "mention").alias("text"))
    new = [r["text"] for r in surrogates.replace_entities(text, "key").collect()]
    assert len(set(new)) == 64 and not set(new) & {r["mention"] for r in mails.collect()}


def test_texts_are_searched_once_to_list_their_entities(spark, monkeypatch):
    """Made-up people whose short surnames clash, so that some are drawn again."""
    plans, store = [], surrogates.store
    monkeypatch.setattr(surrogates, "store", lambda df, name: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df, name))
    rows = [(f"Dr {a}{b}",) for a in "BCDFGHJKLM" for b in "aeiou"] + [("Dr Ba met Dr Ba.",), ("Dr Ba met Dr Ba.",), ("",), (None,)]
    new = surrogates.replace_entities(spark.createDataFrame(rows, "text string").repartition(2), "key")
    searches = [n for p in plans if (n := p.count("regexp_extract_all(text"))]
    assert searches == [2]  # for all entities, and again with the surnames found
    got = Counter((r["text"], r["n_replaced"]) for r in new.collect())
    assert len(got) == 53 and max(got.values()) == 2 and got["", 0] == got[None, 0] == 1


def test_people_are_found_without_titles_and_stay_apart(spark):
    """Made-up people who share a surname."""
    given = "Adam Alan Albert Brian Carl Daniel David Eric Felix Frank George Henry Hugo John Karl Kevin Leon Louis Martin Peter".split()
    rows = [("Anna Smith and Prof. Smith met. Smith's talk; Smithers left.",), ("Dr Anna van der Smith. Then Smith said so to Peter J. Miller.",)]
    rows += [(f"Mr {g} Miller",) for g in given]
    got = [r["text"] for r in surrogates.replace_entities(spark.createDataFrame(rows, "text string"), "key").collect()]
    first = re.fullmatch(r"([\w-]+) (\w+) and Prof\. (\w+) met\. (\w+)'s talk; Smithers left\.", got[0])
    assert first[2] == first[3] == first[4] != "Smith"
    second = re.fullmatch(r"Dr [\w-]+ (\w+)\. Then (\w+) said so to [\w-]+ (\w+)\.", got[1])
    assert second[1] == second[2] == first[2]
    assert len(set(got[2:])) == len(given) and {t.split()[-1] for t in got[2:]} == {second[3]}


def test_a_free_surrogate_always_exists(spark):
    """Made-up: a masked password, and nearly all surnames of two letters."""
    names = [a + b for a in "BCDFGHJKLMNPQRSTVWXZ" for b in "aeiou"]
    rows = [("password: ******** and password: 密码密码密码",)] + [(f"Dr {n}",) for n in names]
    got = [r["text"] for r in surrogates.replace_entities(spark.createDataFrame(rows, "text string"), "key").collect()]
    assert got[0].startswith("password: ******** and password: ") and "密" not in got[0]
    assert len(set(got[1:])) == len(names) and not {t.split()[-1] for t in got[1:]} & set(names)
