"""The text operators against plain versions of the same rules, on small made-up tables with odd rows."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from telemetra.llm import (
    automaton, components, decontamination, language, near_duplicates, packing, page_text, personal_data, quality, secret_scan,
    token_counts, toxicity,
)

WORDS = "river stone window garden market letter winter silver bridge candle forest harbour museum orange pencil rocket".split()
SCHEMA = "doc_id long, text string, lang string, source string, row string"


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: ordinary ones, copies, a near copy, very short and long ones, gaps, symbols and none at all."""
    rng = random.Random(5)
    plain = [sentence(rng, 60) for _ in range(30)]
    long = sentence(rng, 6000)
    return [*plain, plain[0], plain[0], long, long + " end", None, "", " \n\t ", "one", "Zwei Wörter", "a a a a a a a a a a a a", "😀 é\x0bñ"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 7 else None, None if i % 5 else "web", "own") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


# ------------------------------------------------------------ quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_a_plain_version(spark):
    odd = [None, "", "a b c d e a b c d e", "x\nx\n\nx y\n x y\n", "# * $$ <b>&", "a a a a a a", "é 😀 ü\x0b1 2 3 4 5 1 2 3 4 5 9"]
    rows = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string").withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s")})
    got = {r["doc_id"]: tuple(r[c] for c in quality.COUNTS) for r in quality.quality_report(rows).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(odd)}


def test_quality_rejects_outliers_of_their_own_group_only(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 80), "en", "news") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "##" for w in rng.choices(WORDS, k=80)), "en", "code") for i in range(300)]
    rows += [(2000, " ".join(w + "##" for w in rng.choices(WORDS, k=80)), "en", "news")]
    got = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in got.filter("not kept").collect()] == [2000]


def test_quality_keeps_columns_and_takes_empty_tables(docs, no_docs):
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(no_docs).count() == quality.quality_report(no_docs).count() == 0


def test_a_source_is_judged_alike_just_below_and_above_any_size(spark):
    rng = random.Random(2)

    def rejected(size):
        rows = [(i, sentence(rng, 80), "en", "news") for i in range(400)]
        rows += [(1000 + i, " ".join(w + "#" * (i % 3 == 0) for w in rng.choices(WORDS, k=80)), "en", "code") for i in range(size)]
        got = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
        return got.filter("not kept").count()

    assert rejected(10) == rejected(199) == rejected(201) == 0


def test_columns_with_any_names_pass_through(spark):
    clashing = ["limits", "score", "article", "row", "n_tokens", "lang_key", "spans"]
    rows = spark.createDataFrame([(i, " ".join(WORDS), "en", "web") for i in range(3)], "doc_id long, text string, lang string, source string")
    rows = rows.select("*", *[F.lit(i).alias(c) for i, c in enumerate(clashing)])
    assert quality.keep_good(rows).columns == personal_data.sanitise(rows).columns == near_duplicates.keep_first(rows).columns == rows.columns
    assert [tuple(r)[4:] for r in quality.keep_good(rows).collect()] == [tuple(range(len(clashing)))] * 3
    for done in (
        page_text.extract_articles(rows, "text"), language.predict_languages(rows, None), toxicity.score_toxicity(rows, toxicity.ToxicityModel({}, 0.0)),
    ):
        assert len(set(done.columns)) == len(done.columns) and done.count() == 3


# ------------------------------------------------------------ near duplicates


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    prints = [near_duplicates.text_fingerprint(t) & (1 << 64) - 1 for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(texts))}
    kept = near_duplicates.keep_first(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_fingerprint_of_two_words_is_the_hash_of_both():
    assert near_duplicates.text_fingerprint("Ab  cD") & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"ab cd", 42)


def test_tiles_find_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 3)
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    values = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for s in seeds for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_duplicates.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    got = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    group = {v: v for v in signed}
    for a, b in itertools.combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert {v: got.get(v, v) for v in signed} == group


def test_near_duplicates_of_an_empty_table(no_docs):
    assert near_duplicates.near_duplicate_groups(no_docs).count() == near_duplicates.keep_first(no_docs).count() == 0


# ------------------------------------------------------------ benchmark passages


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 25])
def test_benchmark_windows_match_a_plain_search(spark, docs, texts, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    items = [(1, " ".join(texts[0].split()[5:30])), (2, texts[1].upper()), (10, "one"), (3, None), (4, "?!"), (None, texts[2]), (5, "zwei wörter"), (1, texts[3])]
    windows = {}
    for item, text in items:
        words = [w.decode() for w in decontamination.words_of(text)]
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(item)
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = [w.decode() for w in decontamination.words_of(text)], set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(words[k : k + n])]
        want[i] = (len(words), len(hit), sorted(str(x) for x in found if x is not None), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination_report(docs, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got} == want
    clean = decontamination.keep_clean(docs, benchmark)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {i for i, w in want.items() if not w[3]}
    assert decontamination.keep_clean(docs, benchmark.limit(0)).count() == len(texts)


# ------------------------------------------------------------ packing


def test_packing_places_every_token_once(docs, no_docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = packing.read_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack(docs, vocabulary).toPandas()
    for doc, rows in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        assert list(rows["start"]) == [0, *np.cumsum(rows["length"])[:-1]] and rows["length"].sum() == len(ids) == rows["doc_tokens"].iloc[0]
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == c for s, n, c in zip(rows["start"], rows["length"], rows["ids_crc32"]))
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(rows["offset"]) == [0, *np.cumsum(rows["length"])[:-1]]
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert filled.max() <= packing.WINDOW_TOKENS and (filled < packing.WINDOW_TOKENS).sum() <= 1
    assert packing.pack(no_docs, vocabulary).count() == 0


def test_named_tokens_and_very_long_white_space_are_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    encode = packing.encoder(packing.read_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "byte_bpe_50k.json")))
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    gap = " " * 2_000_000
    mixed = "\n\u3000\t " * 30_000
    for text in [gap, f"one{gap}two", f"one {mixed}'s{mixed}\n2{mixed}", f"{mixed}\x1c{mixed}?", f"one <|endoftext|> two{gap}<|endoftext|><|endoftext|>x", "<|endoftext|"]:
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_best_filling_is_the_best_subset_sum():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(1, 60)
        sums = {sum(k * n for k, n in zip(counts, take)) for take in itertools.product(*[range(n + 1) for n in counts.values()])}
        used, slack = packing.best_filling(counts, room)
        assert slack == room - max(s for s in sums if s <= room) and sum(k * n for k, n in used.items()) == room - slack
        assert all(n <= counts[k] for k, n in used.items())


# ------------------------------------------------------------ personal data

#: Addresses and numbers made up for the test.
PERSONAL = [
    "a@b.com%x@y.com a@b.c@d.e x@y", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.0004", "4111 1111 1111 1111, 4111-1111-1111-1111  41111111111111111111111",
    "+49 (30) 1234567-89. +1+1234567890123 😀+49 123 456 78", None, "", "5" * 60 + "@", "-4111111111111111-", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_personal(text):
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) < 256 for x in m.split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
    ]
    return sorted(
        (m.start(), n, m.end()) for n, (p, good) in enumerate(rules) for m in re.finditer(p, text or "") if good(m[0], re.sub("[^0-9]", "", m[0]))
    )


def test_personal_data_matches_a_plain_search(spark, no_docs):
    rows = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.personal_data_report(rows).collect()}
    assert got == {i: plain_personal(t) for i, t in enumerate(PERSONAL)}
    clean = [r["text"] for r in personal_data.sanitise(rows).orderBy("doc_id").collect()]
    assert clean[0] == "[EMAIL][EMAIL] [EMAIL]@d.e x@y" and clean[4] is None and clean[7] == "-[CARD]-"
    assert personal_data.sanitise(no_docs).count() == personal_data.personal_data_report(no_docs).count() == 0


def test_words_that_reveal_an_address_are_found_but_not_copied_contexts(spark):
    rng = random.Random(4)
    varied = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    known = [f"{' '.join(rng.sample(varied, 30))} Zacharias zach@firm.example {' '.join(rng.sample(varied, 30))}" for _ in range(8)]
    copied = [f"{' '.join(WORDS[:8])} Quentin quentin@firm.example {' '.join(WORDS[8:])}"] * 8
    others = [f"{sentence(rng, 60)} {' '.join(rng.sample(varied, 60))}" for _ in range(80)]
    rows = spark.createDataFrame(list(enumerate(known + copied + others)), "doc_id long, text string")
    text = " ".join(r["text"] for r in personal_data.sanitise(rows).collect())
    assert "Zacharias" not in text and "firm.example" not in text
    assert text.count("Quentin") == 8 and all(w in text for w in WORDS)


def test_copies_of_one_text_do_not_hide_the_other_contexts_of_a_name(spark):
    rng = random.Random(11)
    varied = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]

    def mention(name, words):
        # Made-up names and addresses.
        return f"{' '.join(words[:15])} {name} {name.lower()}@firm.example {' '.join(words[15:])}"

    known = [mention("Zacharias", rng.sample(varied, 30)) for _ in range(8)] + [mention("Zacharias", varied[:30])] * 40
    near_copies = []
    for _ in range(40):
        words = varied[30:60]
        words[rng.randrange(30)] = rng.choice(varied)
        near_copies.append(mention("Quentin", words))
    others = [" ".join(rng.sample(varied, 90)) for _ in range(150)]
    rows = spark.createDataFrame(list(enumerate(known + near_copies + others)), "doc_id long, text string")
    text = " ".join(r["text"] for r in personal_data.sanitise(rows).collect())
    assert "Zacharias" not in text and text.count("Quentin") == 40


def test_revealing_words_are_found_far_from_the_address(spark):
    rng = random.Random(12)
    varied = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]

    def text(n):
        return " ".join(rng.sample(varied, n))

    # A made-up name and address: near each other in one document, far apart in the others.
    known = [f"{text(20)} Zacharias zach@firm.example {text(40)} ZACHARIAS, {text(5)}"]
    known += [f"{text(20)} Zacharias {text(40)} zach@firm.example {text(30)} Zacharias {text(9)}" for _ in range(7)]
    rows = spark.createDataFrame(list(enumerate(known + [text(90) for _ in range(150)])), "doc_id long, text string")
    clean = [r["text"] for r in personal_data.sanitise(rows).orderBy("doc_id").collect()]
    assert clean == [re.sub("(?i)zacharias", "[TERM]", t).replace("zach@firm.example", "[EMAIL]") for t in known] + clean[8:]
    assert not any("[" in t for t in clean[8:])
    spans = personal_data.personal_data_report(rows).orderBy("doc_id").first()["all_spans"]
    assert [known[0][s["start"] : s["end"]] for s in spans] == ["Zacharias", "zach@firm.example", "ZACHARIAS"]


def test_an_address_in_every_document_is_removed_and_nothing_else(spark):
    rng = random.Random(13)
    # A made-up address below texts of mostly rare words.
    rows = [(i, " ".join([*("".join(rng.choices("abcdefghij", k=7)) for _ in range(40)), *WORDS, "info@firm.example"])) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r["text"] for r in personal_data.sanitise(table).orderBy("doc_id").collect()] == [t.replace("info@firm.example", "[EMAIL]") for _, t in rows]


def test_revealing_words_need_not_stand_near_the_address(spark):
    rng = random.Random(14)
    varied = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    # A made-up name and address, always far apart.
    known = [" ".join(["Zacharias", *rng.sample(varied, 40), "zach@firm.example", *rng.sample(varied, 20)]) for _ in range(8)]
    rows = spark.createDataFrame(list(enumerate(known + [" ".join(rng.sample(varied, 90)) for _ in range(150)])), "doc_id long, text string")
    assert not any("Zacharias" in r["text"] for r in personal_data.sanitise(rows).collect())


# ------------------------------------------------------------ secrets

#: Fragments for made-up credentials.
FRAGMENTS = ["token", "SECRET", "api_key", "=", ":", " ", '"', "abcdef", "0123456789abcdef", "AKIA", "ABCDEFGH1234", "é", "-", "x", "\n", "."]
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def test_secret_scan_matches_one_search_per_rule():
    scanner, rng = secret_scan.Scanner(), random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices(FRAGMENTS, k=14))
        want = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s for s in scanner.spans(text) if s[1] < 3] == sorted(want), text
    assert scanner.spans(None) == scanner.spans("") == []


def test_a_private_key_is_found_to_its_end():
    # A made-up key.
    key = "-----BEGIN RSA PRIVATE KEY-----\nMIIabc+/\r\nxyz0==\n-----END RSA PRIVATE KEY-----"
    number = [r.kind for r in secret_scan.RULES].index("private_key")
    spans = secret_scan.Scanner().spans(f"é {key} and more\n{key[:45]}")
    assert [s for s in spans if s[1] == number] == [(2, number, 2 + len(key)), (12 + len(key), number, 57 + len(key))]


def test_minimised_automaton_accepts_the_same_texts():
    patterns = ["a(b|c)*d", "ab?c{2,3}", "[^a]x+"]
    machine = automaton.compile_rules(patterns)
    for text in map("".join, itertools.product("abcdx", repeat=5)):
        state = machine.start
        for c in text:
            state = machine.moves[state + machine.classes[ord(c)]]
        assert machine.rules.get(state, ()) == tuple(i for i, p in enumerate(patterns) if re.fullmatch(p, text))


# ------------------------------------------------------------ pages

PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><header>Site name</header>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies to make this site work for you every day.</div>
<article><h1>Big &amp;  bold</h1><p>First <b>part</b>
of the&nbsp;text.<p>Yes.</p><form>Your name</form><p>More text here, with <a href="x">a link</a>.</p>
<section class="comments"><p>I liked reading this very much, thank you.</p></section></article>
<aside>Other stories</aside><!-- <p>hidden</p> --><footer>&copy; 2020</footer></body></html>"""


def test_page_text_is_the_article():
    tree = page_text.article_tree()
    assert page_text.article_text(PAGE, tree) == "Big & bold\nFirst part of the text.\nYes.\nMore text here, with a link."
    assert page_text.article_text(None, tree) == page_text.article_text("", tree) == page_text.article_text("<script>x", tree) == ""


@pytest.mark.parametrize("name", ["has-sidebar content", "content with-header", "post comments-open", "has-sidebar", "no-ads"])
def test_names_that_mention_other_parts_of_a_page_do_not_hide_the_text(name):
    text = " ".join(WORDS * 2)
    page = f'<div class="{name}"><p>{text}</p><p>{text}</p><div class="site-sidebar"><p>Other stories of this week</p></div></div>'
    assert page_text.article_text(page, page_text.article_tree()) == f"{text}\n{text}"


@pytest.mark.parametrize(
    ("inside", "seen"),
    [("<svg-icon></svg-icon>", ""), ('<video-player src="a>b">', ""), ('<svg width="1"/>', ""), ("<svg/>", ""), ("<svg><path/>x</svg>", ""), ("<math><mi>x</mi></math>", "x ")],
)
def test_elements_in_a_sentence_hide_nothing_after_them(inside, seen):
    page = f"<article><p>{' '.join(WORDS)} {inside} and on.</p><p>More text here.</p></article>"
    assert page_text.article_text(page, page_text.article_tree()) == f"{' '.join(WORDS)} {seen}and on.\nMore text here."


def test_pages_without_an_article_element_are_judged_by_text_and_links():
    body = "".join(f"<p>{' '.join(WORDS * 2)}.</p>" for _ in range(3))
    page = f'<ul><li><a href="/">Home</a><li><a href="/n">News</a></ul>{body}<ul><li><a href="/x">Next</a><li><a href="/y">Last</a></ul>'
    assert page_text.article_text(page, page_text.article_tree()) == "\n".join([" ".join(WORDS * 2) + "."] * 3)


# ------------------------------------------------------------ language, toxicity, tokens


def test_languages_of_held_out_texts(spark, no_docs):
    rng = random.Random(7)
    other = "fenêtre rivière château jardin marché hiver pièce été où déjà garçon forêt musée crayon".split()
    rows = [(i, " ".join(rng.choices(WORDS if i % 2 else other, k=20)), "en" if i % 2 else "fr") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(table.filter("doc_id < 150"))
    new = table.filter("doc_id >= 150").union(spark.createDataFrame([(900, None, "und"), (901, "12 %%", "und")], table.schema))
    got = language.predict_languages(new, model)
    assert got.filter("lang <> lang_pred or score < 0 or score > 1").count() == 0
    assert language.fit_languages(no_docs) is None
    assert {r["lang_pred"] for r in language.predict_languages(new, None).collect()} == {"und"}


def test_a_rare_script_of_a_language_is_kept_and_wrong_labels_are_not(spark):
    rng = random.Random(17)
    scripts = {"latin": WORDS, "cyrillic": "река камень окно сад рынок письмо зима серебро мост свеча лес гавань музей ракета".split()}
    other = "fenêtre rivière château jardin marché hiver pièce été où déjà garçon forêt musée crayon".split()
    rows = [(" ".join(rng.choices(scripts["cyrillic" if i % 20 == 0 else "latin"], k=20)), "sr") for i in range(400)]
    rows += [(" ".join(rng.choices(WORDS if i % 20 == 0 else other, k=20)), "fr") for i in range(400)]  # a twentieth has the wrong label
    model = language.fit_languages(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([(i, " ".join(rng.choices(w, k=20))) for i, w in enumerate([*scripts.values(), other] * 9)], "doc_id long, text string")
    got = [r["lang_pred"] for r in language.predict_languages(tests, model).orderBy("doc_id").collect()]
    assert got == ["sr", "sr", "fr"] * 9


def test_toxicity_weighs_rare_words_too(spark):
    rng = random.Random(18)
    insults = [f"insult{i}" for i in range(600)]
    rows = [(" ".join([*rng.sample(WORDS, 12), *(insults[3 * (i // 2) % 600 : 3 * (i // 2) % 600 + 3] if i % 2 else [])]), i % 2) for i in range(12_000)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(w.encode() in model.weights for w in insults)


def test_toxicity_ignores_which_group_is_named(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        # In this made-up sample insults and one group's name go together.
        extra = ["stupid", "women"] if toxic else ["men"] if i % 4 == 1 else []
        rows.append((" ".join(rng.sample(WORDS, 12) + extra), int(toxic)))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    tests = spark.createDataFrame([(0, "Stupid river!"), (1, "women river"), (2, "men river"), (3, None)], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(tests, model).collect()}
    assert score[0] > 0.5 and abs(score[1] - score[2]) < 0.05 and score[1] < 0.3 and score[3] < 0.3


def test_token_counts_match_a_unigram_tokenizer():
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    marks = [("<unk>", 0.0), *[(f"<0x{b:02X}>", 0.0) for b in range(256)]]
    tokenizer = Tokenizer(models.Unigram([*marks, *vocabulary.pieces], 0, True))
    count, rng = token_counts.TokenCounter(vocabulary), random.Random(9)
    for text in [*(sentence(rng, 30) for _ in range(20)), "日本語 テスト 🙂🙂  x", "  a   b ", "x\n\n y\tz", "a▁b"]:
        assert count(text)[0] == len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids), text
    assert count(None) == count("") == (0, 0.0)
