"""Licenses, languages, quality, personal data, mixing, chats and archives."""

import base64
import gzip
import hashlib
import io
import json
import math
import random
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from fleetstats.llm import chat, language, licenses, mixing, pii, quality, tables, warc


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_license_phrases_against_word_search(spark):
    texts = [None, "", "mit", "MIT License", "the MIT-license, mit  license mit", "mitlicense",
             "GNU General Public License v3", "general public", "é mit license ü" * 3,
             "word " * 60_000 + "apache license"]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    for doc_id, text in enumerate(texts):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        expected = [(k, i) for k, t in enumerate(licenses.PHRASES) for i in range(len(words))
                    if words[i:i + len(t.words.split())] == t.words.split()]
        spans = [(s["template"], s["first_word"]) for s in found[doc_id]["spans"]
                 if s["template"] < len(licenses.PHRASES)]
        assert found[doc_id]["n_words"] == len(words) and spans == expected


def test_license_notice_with_a_changed_word(spark):
    notice = licenses.NOTICES[0].words.replace("obtaining a copy", "obtaining any single copy")
    (row,) = licenses.scan_licenses(frame(spark, [f"Hello. {notice} bye"])).collect()
    (span,) = row["spans"]
    assert span["template"] == len(licenses.PHRASES) and 0.6 < span["found"] < 1


def test_languages_on_held_out_texts(spark):
    rng = random.Random(5)
    words = {"xx": ["kala", "mena", "tiku", "lo"], "yy": ["strong", "wurf", "gend", "ab"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=8)), lang) for i in range(200)
            for lang in [("xx", "yy")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 100"))
    found = docs.where("doc_id >= 100").select(
        "lang", language.predicted_language(model).alias("f")).collect()
    assert all(r["lang"] == r["f"]["lang"] and 0 <= r["f"]["score"] <= 1 for r in found)
    odd = frame(spark, [None, "", "12 + 3!", "kala"]).select(
        language.predicted_language(model)["lang"]).collect()
    assert [r[0] for r in odd] == ["und", "und", "und", "xx"]
    assert language.learn_languages(docs.limit(0)).predict("kala") == ("und", 0.0)
    kept = language.keep_known_languages(docs.unionByName(
        spark.createDataFrame([(900, "kala lo", None), (901, "...", "xx")], docs.schema)))
    assert kept.columns == docs.columns and kept.count() == 201
    assert kept.where("doc_id = 900").first()["lang"] == "xx"


def test_texts_stay_when_no_row_names_a_language(spark):
    docs = frame(spark, ["kala lo", "...", None]).withColumn("lang", F.lit(None).cast("string"))
    assert [tuple(r) for r in language.keep_known_languages(docs).collect()] == [(0, "kala lo", "und")]


def test_sample_keeps_its_expected_size_at_every_size():
    for rows in (1, 999, 1000, 1001, 10**6, 10**10, 10**15):
        share = (tables.last_place(1000, rows) + 2**63 + 1) / 2**64
        assert share * rows == pytest.approx(min(rows, 1000))


def plain_code_length(counts, text, context):
    """Bits of a text in one language, byte by byte down the contexts."""
    codes = b" " * context + language.letter_bytes(text).tobytes()
    bits = 0.0
    for i in range(context + 1, len(codes)):
        for size in range(context, -1, -1):
            before = codes[i - size:i]
            followers = {s[-1]: n for s, n in counts.items() if s[:-1] == before}
            whole = sum(followers.values()) + len(followers)
            if codes[i] in followers:
                bits += math.log2(whole / followers[codes[i]])
                break
            bits += math.log2(whole / len(followers)) if followers else 0
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("context", [1, 4, 6])
def test_code_lengths_against_a_walk_down_the_contexts(spark, context):
    # Invented words in four scripts.
    texts = [("aa", "kala mena kala lo mena kala"), ("aa", "Kalamena, lo!"), ("bb", "ωλα μενω ωλα"),
             ("bb", None), ("cc", "天地人 天地 人天地"), ("cc", "x"), ("aa", "")]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    model = language.learn_languages(docs, context=context)
    counts = {lang: {} for lang in model.languages}
    for lang, text in texts:
        codes = b" " * context + language.letter_bytes(text or "").tobytes()
        for end in range(context + 1, len(codes) + 1):
            for size in range(1, context + 2):
                part = codes[end - size:end]
                counts[lang][part] = counts[lang].get(part, 0) + 1
    counts = {lang: {s: n for s, n in own.items() if n > 1 or len(s) < 3} for lang, own in counts.items()}
    for text in ["kala", "", "lo lo", "天地 kala ωλ", "жук 😀 kalamena", "mena " * 50]:
        expected = [plain_code_length(counts[lang], text, context) for lang in model.languages]
        assert model.code_lengths(text).tolist() == pytest.approx(expected, abs=1e-2)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(7)
    words = ["tree", "house", "river", "stone", "walks", "under", "the", "a"]
    texts = [" ".join(w + ("%%%" if i % 3 == 0 else "") for w in rng.choices(words, k=60))
             for i in range(300)]
    docs = frame(spark, texts + ["", None])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(150, None)],
                                   "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select(
        "doc_id", quality.quality_score(model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[300] == scores[301]
    right = sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(150, 300))
    assert right >= 145
    one_class = quality.learn_quality(docs, labels.where("quality = 1"))
    assert one_class.score("any") > 0.9
    assert quality.learn_quality(docs, labels.limit(0)).score("any") == 0.5


# Invented personal data and near misses.
PERSONAL = [
    None, "", "a@b.co_m@z.org, x@y, q@w.e.r. 1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.004",
    "card 4111 1111 1111 1111, 4111 1111 1111 1112, 4111-1111-1111-1111", "+1 (212) 555-0100. +12",
    "é😀 mail me: ü.x@mail.example.com now", "9" * 100_000 + " +" + "1 " * 50_000, "1.1.1.1" * 3,
    "IBAN GB82 WEST 1234 5698 7654 32, GB82WEST12345698765433", "SSN 123-45-6789", "123-45-6789"]


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for number, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1]))
            if {"email": True, "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
                "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split("."))}[kind]:
                yield number, m.start(), m.end()


def test_personal_data_against_plain_search(spark):
    rows = {r["doc_id"]: [tuple(s)[:3] for s in r["spans"]]
            for r in pii.find_pii(frame(spark, PERSONAL)).collect()}
    for doc_id, text in enumerate(PERSONAL):
        assert [s for s in rows[doc_id] if s[0] < 4] == list(plain_spans(text or "")), text[:50]
    assert [s[0] for s in rows[8] if s[0] > 3] == [4]
    assert [s[0] for s in rows[9]] == [5] and rows[10] == []


def test_bank_accounts_end_where_their_country_says(spark):
    # Account numbers from public examples, in invented sentences.
    numbers = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947"]
    after = ["", " Thanks", " BIC COBADEFF", " 2024", " A", ", ok", " " + numbers[1]]
    texts = [f"to {n}{a}" for n in numbers for a in after]
    # The first start is that of no valid number, but covers one.
    texts += ["AT12 " + numbers[0], numbers[0] + "1", numbers[0] + "x", numbers[0][:-1] + "3"]
    rows = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == 4]
            for r in pii.find_pii(frame(spark, texts)).collect()}
    for i, text in enumerate(texts[:-4]):
        number = numbers[i // len(after)]
        assert rows[i] == [number] + [numbers[1]] * (i % len(after) == 6), text
    assert [rows[i] for i in range(len(texts) - 4, len(texts))] == [[numbers[0]], [], [], []]


def test_context_words_count_for_a_whole_list(spark):
    # Invented numbers.
    ids = [f"{100 + i}-45-{6000 + i}" for i in range(30)]
    far = "and then nothing of the kind for a long while "
    texts = ["SSN " + ", ".join(ids), ", ".join(ids), f"SSN {ids[0]} {far}{ids[1]}, {ids[2]}",
             f"{ids[0]}, SSN {ids[1]}, {ids[2]}", "card 12 of 4111 1111 1111 1111"]
    rows = {r["doc_id"]: r["spans"] for r in pii.find_pii(frame(spark, texts)).collect()}
    found = [[texts[i][s["start"]:s["end"]] for s in rows[i]] for i in range(4)]
    assert found == [ids, [], ids[:1], ids[1:3]]
    assert [s["score"] for s in rows[4]] == [1.0]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None]), "x")
            for i in range(2000)] + [(5000, "tiny", "z", "x"), (5001, None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    once = {tuple(r) for r in mixing.mix_sources(docs, shard_words=5000).collect()}
    assert once == {tuple(r) for r in mixing.mix_sources(
        docs.repartition(7), shard_words=5000).collect()}
    assert len(once) == len(rows)
    by_source = {}
    for _, _, source, size, source_size, target, taken in once:
        assert 0 <= taken <= 3 * size
        total = by_source.setdefault(source, [source_size, target, 0])
        total[2] += taken
    assert sum(t[1] for t in by_source.values()) == pytest.approx(sum(t[0] for t in by_source.values()))
    assert by_source["z"][1] == 3
    assert all(abs(target - taken) <= 16 for _, target, taken in by_source.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.take_mix(docs).columns == [*docs.columns, "taken_words"]


def test_apportionment_by_highest_quotients(spark):
    rng = random.Random(9)
    for seats in (1, 7, 50):
        votes = {k: rng.randint(0, 500) for k in range(12)}
        won = dict.fromkeys(votes, 0)
        for _ in range(seats):
            won[max(votes, key=lambda k: (votes[k] / (2 * won[k] + 1), -k))] += 1
        table = spark.createDataFrame([(0, k, v) for k, v in votes.items()], "g int, k int, v int")
        found = mixing.apportion(table, ["g"], "k", "v", F.lit(seats), "won").collect()
        assert {r["k"]: r["won"] for r in found} == won


def test_chats(spark):
    schemas = {"add": {"type": "object", "required": ["x"], "additionalProperties": False,
                       "properties": {"x": {"type": ["integer", "object"]}}}}

    def call(name, x):
        return {"id": name, "name": "add", "arguments": {"x": x}}

    # Invented chat turns: call b needs the result of the later call c.
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "assistant", None, json.dumps([call("b", {"$result": "c"}), call("c", 2)]), None),
        (1, 2, "tool", "4", None, "b"), (1, 3, "tool", "3", None, "c"),
        (2, 0, "assistant", "", json.dumps([call("b", "two"), call("d", {"$result": "e"}),
                                            call("e", {"$result": "d"}), call("f", 1)]), None),
        (2, 1, "tool", "?", None, "b"), (2, 2, "tool", "?", None, "zz"), (None, None, None, None, None, None)]
    messages = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string")
    found = chat.format_chats(messages, schemas).collect()
    first = sorted((r["turn"], r["step"], r["role"], r["call_id"]) for r in found if r["conv_id"] == 1)
    assert [f[2:] for f in first] == [("user", None), ("assistant", "c"), ("tool", "c"),
                                      ("assistant", "b"), ("tool", "b")]
    problems = {(r["role"], r["call_id"]): r["problem"] for r in found if r["conv_id"] == 2}
    assert problems["assistant", "b"] == "arguments.x is not of type integer or object"
    assert problems["assistant", "d"] == problems["assistant", "e"] == "needs a result that never comes"
    assert problems["assistant", "f"] == "no result" and problems["tool", "zz"] == "no call"
    for r in found:
        assert r["message"] == chat.canonical(json.loads(r["message"]))


def test_chats_of_any_content_give_a_row(spark):
    schemas = {"f": {"type": "object", "properties": {"x": {"type": "integer"}}}}

    def calls(*arguments):
        return "[" + ",".join(f'{{"id":"{k}","name":"f","arguments":{a}}}' for k, a in enumerate(arguments)) + "]"

    # Invented turns: numbers without a finite value, deep nesting, half a character, broken calls.
    rows = [(1, 0, "assistant", None, calls('{"x":1e999}', '{"x":NaN}', '{"x":2.0}', '{"y":"\\ud800"}'), None),
            (2, 0, "assistant", "text", '[{"id": "a", "name"', None), (3, 0, "assistant", None, "[]", None),
            (4, 0, "assistant", None, "7", None), (5, 0, "assistant", "kept", "", None)]
    messages = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string")
    found = {(r["conv_id"], r["call_id"]): r["problem"] for r in chat.format_chats(messages, schemas).collect()}
    bad = "calls are not a list of calls"
    assert {k: v for k, v in found.items() if k[0] > 1} == {
        (2, None): bad, (3, None): None, (4, None): bad, (5, None): None}
    assert {k[1] for k in found if k[0] == 1} == {"0", "1", "2", "3"} and found[1, "2"] == "no result"
    for text in ('{"x":1e999}', '{"x":-Infinity}', '{"x":NaN}'):
        assert chat.checked_arguments("f", text, schemas)[1] == "arguments are not JSON"
    deep = "[" * 100_000 + "]" * 100_000
    assert chat.checked_arguments("f", deep, schemas) == (json.dumps(deep), "arguments are nested too deeply")
    assert chat.checked_arguments("f", '{"y":"\\ud800é"}', schemas) == ('{"y":"\\ud800é"}', None)


def test_calls_are_ordered_like_by_plain_recursion(spark):
    rng = random.Random(8)
    calls = [(1, str(i), i // 3, [] if i == 0 else [str(i - 1)]) for i in range(300)]  # one long chain
    calls += [(2, str(i), rng.randrange(5), [str(rng.randrange(45)) for _ in range(rng.randrange(3))])
              for i in range(40)]
    calls = [(c, i, t, sorted(set(n))) for c, i, t, n in calls]
    known = {(c, i): (t, n) for c, i, t, n in calls}

    def place(key, above=()):
        if key not in known or key in above:
            return None
        turn, needs = known[key]
        found = [place((key[0], n), (*above, key)) for n in needs]
        return None if None in found else max([(turn, 0), *((t, s + 1) for t, s in found)])

    got = {(r["conv_id"], r["call_id"]): tuple(r["at"]) for r in chat.order_calls(spark.createDataFrame(
        calls, "conv_id long, call_id string, turn long, needs array<string>")).collect()}
    assert got == {key: place(key) for key in known if place(key) is not None}


def test_package_of_another_writer(spark, scratch_dir):
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>page</p>"
    digest = base64.b32encode(hashlib.sha1(b"<p>page</p>").digest()).decode()
    record = (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.b/\r\n"
              f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http; msgtype=response\r\n"
              f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"
    packed = gzip.compress(record)
    line = {"url": "http://a.b/", "offset": "3", "length": str(len(packed)), "filename": "crawl.warc.gz"}
    for name in ("one", "two"):
        with zipfile.ZipFile(f"{scratch_dir}/{name}.wacz", "w") as archive:
            archive.writestr("archive/crawl.warc.gz", b"xxx" + packed)
            archive.writestr("indexes/all.cdx", f"!meta {{}}\nb,a)/ 20240101000000 {json.dumps(line)}\n")
            archive.writestr("pages/pages.jsonl", "{}", zipfile.ZIP_DEFLATED)
    paths = spark.createDataFrame([(f"{scratch_dir}/{n}.wacz",) for n in ("one", "two")], "path string")
    records = warc.read_packages(paths)
    assert records.rdd.getNumPartitions() == 2
    assert {tuple(r) for r in records.collect()} == {
        ("urn:uuid:1", "http://a.b/", "response", 11, hashlib.sha1(b"<p>page</p>").hexdigest(), None,
         b"<p>page</p>")}


def test_columns_with_names_of_the_operators(spark, scratch_dir):
    rows = [(i, f"word {i} " * 30, "s", "x", "x", "x") for i in range(8)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, label string, refers_to string, taken_words string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality")
    assert 0 < quality.learn_quality(docs, labels).score("word") < 1
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "repeat('x', 2000) AS html", "refers_to")
    assert warc.read_packages(warc.write_packages(pages, scratch_dir)).where("refers_to = '7'").count() == 7
    taken = mixing.take_mix(docs)
    assert sorted(taken.columns) == sorted(docs.columns) and dict(taken.dtypes)["taken_words"] == "bigint"


def test_package_is_a_readable_zip_with_ranges():
    out = io.BytesIO()
    writer = warc.PackageWriter(out)
    for page in range(5):
        writer.record(str(page), warc.record_bytes("http://x", str(page), b"a\r\n\r\nb" * page, "d", None))
    writer.close()
    with zipfile.ZipFile(out) as archive:
        assert archive.testzip() is None and archive.namelist() == [warc.WARC_MEMBER, warc.INDEX_MEMBER]
    assert [p for _, p in warc.read_records(out)] == [b"a\r\n\r\nb" * page for page in range(5)]
    # A short archive of another writer has no ZIP64 records.
    plain = io.BytesIO()
    with zipfile.ZipFile(plain, "w") as archive:
        archive.writestr("member", b"data")
    member = warc.read_directory(plain)["member"]
    assert plain.getvalue()[member.offset:member.offset + member.size] == b"data"
    with pytest.raises(ValueError, match="not a ZIP"):
        warc.read_directory(io.BytesIO(b"nothing"))


def test_archived_pages_come_back(spark, scratch_dir):
    rows = [(1, "http://a", "x" * 2000), (2, None, "x" * 2000), (3, "http://c\n", "short"),
            (4, "http://d", "short"), (5, "http://e", None), (6, "u", "é" * 200_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {int(r["page_id"]): r for r in warc.read_packages(
        warc.write_packages(pages, scratch_dir)).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert found[page]["payload_bytes"] == len(payload)
        assert found[page]["payload"] == (b"" if page == 1 else payload)
    assert (found[1]["record_type"], found[1]["refers_to"]) == ("revisit", "2")
    assert {found[p]["record_type"] for p in (2, 3, 4, 5, 6)} == {"response"}
    assert warc.read_packages(warc.write_packages(pages.limit(0), scratch_dir)).count() == 0


def test_pages_with_one_id_keep_their_own_payloads(spark, scratch_dir):
    a, b, c = "a" * 2000, "b" * 2000, "c" * 2000
    rows = [(1, "u", a), (1, "u", b), (1, "u", c), (2, "u", a), (3, "u", b)]
    found = warc.read_packages(warc.write_packages(
        spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir)).collect()
    assert sorted((r["page_id"], r["refers_to"] or "", r["payload"].decode()) for r in found) == [
        ("1", "", c), ("1", "2", ""), ("1", "3", ""), ("2", "", a), ("3", "", b)]
