"""The corpus operators on small tables, against brute-force versions, with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ruleweave.llm import (bpe, decontaminate, language_model, neighbours, secrets, sharding, simhash, surrogates,
                           toxicity, warc)
from ruleweave.session import work_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns whose names equal those that operators add or use inside.
CLASHING = ", token_ids string, fingerprint int, secrets string, toxicity string, Hits string, features int, label int, id int"

# Made up for the tests: odd texts, repeated rows and ids, and invented credentials.
SENTENCE = "the quick brown fox jumps over the lazy dog and runs away into the dark green forest at night"
ROWS = [(1, SENTENCE), (2, SENTENCE), (2, SENTENCE), (3, SENTENCE.upper() + " again"), (4, None), (5, ""), (6, " \t\n"),
        (7, "one two"), (None, SENTENCE), (None, None), (8, "é̀ ß İstanbul 漢字 <|endoftext|> don't"),
        (9, "a b " * 3000), (10, "password = 'abcdefgh12345678' and AKIA" + "Q" * 16),
        (11, "xy" * 5000), (12, "deadbeefdeadbeef" * 2 + " user_id=some.person https://host.example/path")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "s", None) + (None,) * 8 for i, t in ROWS]
    return spark.createDataFrame(rows, DOCS + CLASHING).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_row(df, *names):
    return Counter(tuple(str(r[n]) for n in names) for r in df.collect())


def test_encoding_equals_the_tokenizer(docs, empty):
    plain = Tokenizer.from_file(bpe.default_tokenizer())
    rows = bpe.encode(docs, decoded=True).collect()
    assert len(rows) == len(ROWS) and "source" in rows[0]
    for r in rows:
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded_text == plain.decode(ids, skip_special_tokens=False)
    again = bpe.decode(bpe.encode(docs)).collect()
    assert Counter(r.decoded_text for r in again) == Counter(r.decoded_text for r in rows)
    assert bpe.encode(empty).count() == 0


def test_joined_halves_equal_one_encoding():
    codec = bpe.TextCodec(bpe.default_tokenizer(), leaf_chars=40)
    rng = random.Random(5)
    pieces = ["a", "ing", "'", "'s", "'re", "!", "=", "1", "é", "é", "́", "ß", "漢", "😀", "<|endoftext|>", "ᄀ", "ᅡ", "ᆨ", "X"]
    for n in range(400):
        text = "".join(rng.choice(pieces if n % 2 else "ab") for _ in range(rng.randrange(1, 500)))
        assert codec.encode_long(text) == codec.tokenizer.encode(text, add_special_tokens=False).ids, text


def shingle_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def test_near_copies_equal_all_pairs(spark, docs, empty):
    got = simhash.near_copies(docs).collect()
    prints = [(i, shingle_print(t)) for i, t in ROWS]
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in got) == Counter(prints)
    assert simhash.near_copies(empty).count() == 0
    # Chains of fingerprints, in tiles so small that there are many pairs of them.
    rng = random.Random(1)
    nodes = [rng.getrandbits(64)]
    for _ in range(300):
        far = rng.random() < 0.2
        nodes.append(rng.getrandbits(64) if far else nodes[-1] ^ sum({1 << rng.randrange(64) for _ in range(3)}))
    nodes = {x: i for i, x in enumerate(nodes)}
    frame = spark.createDataFrame([(x - 2**64 if x >= 2**63 else x, i) for x, i in nodes.items()], "fingerprint long, id long")
    found = {r.id: r.least for r in simhash.smallest_reachable(simhash.near_links(frame, 4, tile_rows=8)).collect()}
    root = {i: i for i in nodes.values()}
    for _ in nodes:
        for x, i in nodes.items():
            root[i] = min(root[j] for y, j in nodes.items() if (x ^ y).bit_count() <= 4)
        if all(root[i] == root[root[i]] for i in root) and _ > 20:
            break
    assert {i: found.get(i, i) for i in root} == root


def test_passages_equal_brute_force(spark, docs, empty):
    rng = random.Random(2)
    for _ in range(500):
        items = [(str(i), " ".join(rng.choice("abc") for _ in range(rng.randrange(9)))) for i in range(4)]
        words = [rng.choice("abcd") for _ in range(30)]
        hit, names = set(), set()
        for name, text in items:
            w = text.split()
            n = min(4, len(w))
            windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names.add(name)
        found, spans = decontaminate.ItemAutomaton(items, 4).scan([w.encode() for w in words])
        assert found == names and {i for a, b, _ in spans for i in range(a, b + 1)} == hit
    items = spark.createDataFrame([(1, SENTENCE), (2, None), (None, "one two"), (1, SENTENCE)], "item_id int, text string")
    long = docs.sparkSession.createDataFrame([(20, "w " * 30 + SENTENCE + " v" * 30, None, None, None)], DOCS)
    assert decontaminate.remove_passages(long, items).first().text == "w " * 30 + " v" * 30
    found = {r.doc_id: r for r in decontaminate.find_passages(docs, items).collect()}
    assert found[1].n_hit == 19 and found[1].item_ids == ["1"] and found[7].n_hit == 2 and found[4].n_words == 0
    kept = {r.doc_id for r in decontaminate.remove_passages(docs, items).collect()}
    assert {4, 5, 6, 8, 9, 10} <= kept and not {1, 2, 3, 7} & kept
    assert decontaminate.find_passages(empty, items).count() == 0
    assert decontaminate.find_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_items_of_any_size_are_found(spark, docs, monkeypatch):
    """Items that don't fit one block give the same passages as in one."""
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = spark.createDataFrame([(i, text(rng.randrange(9))) for i in range(12)] + [(None, "one two"), (12, SENTENCE)],
                                  "item_id int, text string")
    more = docs.unionByName(spark.createDataFrame([(100 + i, text(12) + " d " + text(9)) for i in range(40)],
                                                  "doc_id long, text string"), allowMissingColumns=True)
    rows = lambda: by_row(decontaminate.find_passages(more, items, 5), "doc_id", "text", "n_words", "n_hit", "item_ids", "hits", "text_left")
    kept = lambda: by_row(decontaminate.remove_passages(more, items), "doc_id", "text")
    whole = rows(), kept()
    monkeypatch.setattr(decontaminate, "ITEM_CHARS", 40)
    assert (rows(), kept()) == whole


def test_secrets_and_their_links(docs, empty):
    found = {r.doc_id: r.spans for r in secrets.find_secrets(docs).select("doc_id", secrets.span_list(F.col("secrets")).alias("spans")).collect()}
    assert found[10] == "assign:0:28,access:34:54" and found[4] == found[9] == ""
    assert found[12] == "hex:0:32,identifier:33:52,endpoint:53:78"    # weak parts beside a strong one
    alone = docs.select("doc_id", F.regexp_replace("text", "deadbeef|https.*", "").alias("text")).where("doc_id = 12")
    assert secrets.find_secrets(alone).first().secrets == []
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[10] == "[secret]' and [secret]" and clean[1] == SENTENCE and clean[4] is None
    assert secrets.find_secrets(empty).count() == 0


def test_random_strings_with_a_late_digit_are_found(spark):
    """The strings are made up for the test; the second one has no digit at all."""
    rows = [(1, f"https://host.example/path {'aB' * 30}7{'c' * 5}"), (2, f"https://host.example/path {'aB' * 30}")]
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(secrets.KINDS[s.kind], s.start, s.end) for s in found[1]] == [("endpoint", 0, 25), ("bare", 26, 92)]
    assert found[2] == []


def test_toxic_words_are_learned(spark, empty):
    rng = random.Random(3)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)]
    rows = []
    for i in range(900):
        bad = i % 3 == 0
        text = [rng.choice(words) for _ in range(40)] + ["you blighter", "wretched"] * bad
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_on_labels(table.drop("toxic"), table.drop("text"))
    odd = spark.createDataFrame([(None, None, 1.0), (1, "", 2.0)], "doc_id long, text string, toxicity double")
    assert all(0 <= r.toxicity <= 1 for r in model.score(odd).collect())
    held = model.score(table).where(toxicity.held_out()).collect()
    right = sum((r.toxicity >= toxicity.THRESHOLD) == bool(r.toxic) for r in held)
    assert right >= 0.95 * len(held) and model.score(empty).count() == 0
    none = toxicity.fit_on_labels(table.drop("toxic"), table.drop("text").limit(0))
    assert none.score(odd).count() == 2


def test_few_labels_are_enough_to_learn_from(spark):
    """One toxic text among a few others gives a model; labels of one class stop the pipeline."""
    rows = [(i, f"some calm words {i}" if i else "YOU WRETCHED BLIGHTER!!!", int(not i)) for i in range(9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.fit(table).score(table).collect()}
    assert scores[0] >= toxicity.THRESHOLD > max(scores[i] for i in range(1, 9))
    folder = work_path(spark, "labels-test")
    table.where("toxic = 1").union(table.where("toxic = 1").withColumn("doc_id", F.lit(1))).write.parquet(f"{folder}/labels.parquet")
    with pytest.raises(ValueError, match="both"):
        corpus_pipeline.drop_toxic(spark, table, folder)


def test_shards_move_only_to_the_new_one(docs, empty, spark):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    got = sharding.assign_shards(many, sharding.EIGHT_SHARDS, sharding.NINE_SHARDS).toPandas()
    assert {9} == {len(set(got.grown_shard))} and set(got.grown_shard[got.shard != got.grown_shard]) == {8}
    assert got.groupby("shard").size().between(400, 600).all() and set(got["size"]) == {3}
    odd = sharding.assign_shards(docs, sharding.EIGHT_SHARDS).toPandas()
    assert len(odd) == len(ROWS) and zlib.crc32(SENTENCE.encode()) in set(odd.text_crc32)
    for frame in (got, odd):
        assert all(sorted(s) == list(range(len(s))) for _, s in frame.groupby("shard").slot)
    assert sharding.assign_shards(empty, sharding.EIGHT_SHARDS).count() == 0


def test_archives_give_back_every_page(spark):
    page = "<p>" + "x" * 1200 + "é</p>"
    rows = [(1, "http://a.example/", page), (2, None, page), (3, "u\nv", page), (3, "u\nv", page), (4, "u", None),
            (5, "u", "small"), (6, "u", "small"), (None, "u", page)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = work_path(spark, "archive-test")
    index = warc.write_archives(table, folder)
    got = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload))
                  for r in warc.read_records(index, folder).collect())
    want = Counter()
    for i, _, html in rows:
        data = (html or "").encode()
        to = 3 if html == page and i in (1, 2) else None
        want[i, len(data), hashlib.sha1(data).hexdigest(), to, None if to else data] += 1
    assert got == want
    assert [r.page_id for r in warc.read_records(index.where("page_id = 5"), folder).collect()] == [5]
    assert warc.write_archives(table.limit(0), work_path(spark, "archive-test")).count() == 0


def test_neighbours_are_near_and_exact(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 12)).astype(np.float32)
    x[5:40] = x[4]     # equal vectors: ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2100, [0.0] * 12), (2200, [1.0] * 11 + [None]), (2300, [float("nan")] * 12), (2400, [1.0]), rows[3], (None, rows[1][1])]
    got = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "id % 20 = 0").toPandas()
    x, hits = x.astype(float), 0
    assert set(got.query_id) == set(range(0, 1500, 20))
    for q, found in got.groupby("query_id"):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(len(x)), d)) if i != q][:10]
        hits += len(set(best) & set(found.id))
        assert list(found.sort_values("rank")["rank"]) == list(range(1, 11)) and np.allclose(d[found.id], found.score, rtol=1e-12)
    assert hits >= 0.9 * 750
    few = neighbours.nearest(spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>"), "id = 0").collect()
    assert len(few) == 2
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "id = 0").count() == 0


def test_language_model_beats_word_frequencies(spark, docs, empty):
    rng = random.Random(6)
    tongues = [[a + b + e for a in "bdfgkl" for b in "aeiou"] for e in ("ing", "chen", "mente")]
    rows = [(i, " ".join(rng.choice(tongues[i % 3]) for _ in range(60))) for i in range(300)]
    table = spark.createDataFrame(rows + [(i, t) for i, t in ROWS], "doc_id long, text string").repartition(3)
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    got = language_model.score_texts(table, ~held).toPandas()
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    learned = Counter()
    is_held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    for i, t in rows + ROWS:
        if not is_held(i):
            learned.update(tokens(t))
    total, base = sum(learned.values()), []
    for i, t in rows + ROWS:
        base.append((len(tokens(t)), round(sum(log10((learned[w] + .1) / (total + .1 * (len(learned) + 1))) for w in tokens(t)), 4)))
    assert sorted(base) == sorted(zip(got.n_tokens, got.base_score.round(4)))
    unseen = got[~got.trained_on & (got.n_tokens == 61)]
    assert (unseen.score > unseen.base_score).mean() > 0.95 and (got.score <= 0).all()
    assert language_model.score_texts(empty, "true").count() == 0


def test_surrogates_keep_type_and_identity(spark, docs, empty):
    # Made-up persons, numbers and addresses.
    text = ("Mr. John Smith (john.smith@mail.example.com, +1 (212) 555-0101) met Frau Greta Adler; "
            "card 4111 1111 1111 1111, from 10.1.2.3. JOHN.SMITH@mail.example.com wrote to Mr. John Smith")
    table = spark.createDataFrame([(1, text), (2, "call +1 212 555 0101"), (3, None), (4, "plain")], "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(table, "k").collect()}
    new = got[1].text
    assert not re.search(r"Smith|Adler|555-0101|4111|10\.1\.2\.3|mail\.example", new, re.I)
    names = re.findall(r"Mr\. (\w+ \w+)", new)
    assert names[0] == names[1] and names[0].split()[0] in surrogates.GIVEN["latin", "m"]
    assert re.search(r"Frau (\w+)", new)[1] in surrogates.GIVEN["latin", "f"]
    mails = re.findall(r"[\w.]+@\w+\.example", new)
    assert len(mails) == 2 and mails[0] == mails[1]
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4})", new)[1].replace(" ", "")
    assert (surrogates.check_sum(card[:-1]) + int(card[-1])) % 10 == 0
    digits = lambda t: re.sub(r"\D", "", t)
    assert digits(re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", new)[0]) == digits(got[2].text)
    assert got[3].text is None and got[4].text == "plain" and got[4].entities == []
    made = {surrogates.shifted(f"{n:03}", b"k", "t") for n in range(1000)}
    assert len(made) == 1000
    assert surrogates.replace_personal_data(docs, "k").count() == len(ROWS)
    assert surrogates.replace_personal_data(empty, "k").count() == 0


def test_no_two_persons_share_a_surrogate(spark):
    """Many given names with one surname, and names of every script, all get surrogates of their own.

    The names are made up for the test.
    """
    names = [f"{a}{b}{c}{d} Smith" for a in "BDKLMNRT" for b in "aeiou" for c in "dklmnr" for d in "aeiou"]
    names += ["李明", "王芳", "דוד כהן", "محمد علي", "Éa Ðé", "Li", "김철수"]
    table = spark.createDataFrame([(i, f"Mr {n}") for i, n in enumerate(names)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(table, "k").collect()}
    assert len(set(got.values())) == len(names) and all(got[i] != f"Mr {n}" for i, n in enumerate(names))
    # Two letters have few surrogates: none is shared or its own, under any key.
    for key in (b"a", b"b", b"c"):
        made = {a + b: surrogates.shifted(a + b, key, "t") for a in surrogates.LETTERS[3] for b in "aeiou"}
        assert len(set(made.values())) == len(made) and all(a != b for a, b in made.items())
    lonely = [c for c in map(chr, range(0x30000)) if c.isalpha() and len((surrogates.place_of(c) or " ")[0]) < 2]
    assert lonely == ["\u2e2f"]    # a tilde that counts as a letter, in no script


def test_later_mentions_titles_and_national_numbers():
    """The persons and numbers are made up for the test."""
    make = surrogates.maker(b"k")

    def replaced(text):
        out, at = "", 0
        for a, b, kind, gender in surrogates.entities_of(text):
            out, at = out + text[at:a] + make(kind, text[a:b], gender)[2], b
        return out + text[at:]
    new = replaced("Mr John Smith came. Smith said: SMITH's here, and John too. Dr Smith and Herr Prof. Dr. Adler left Smithfield.")
    given, surname = re.match(r"Mr (\w+) (\w+) came", new).groups()
    assert re.fullmatch(rf"Mr {given} {surname} came\. {surname} said: {surname.upper()}'s here, and {given} too\. "
                        rf"Dr {surname} and Herr Prof\. Dr\. (?!Adler)\w+ left Smithfield\.", new), new
    assert not re.search("Brien|Jones|Smith", replaced("Mr O'Brien, Mrs J. Smith-Jones"))
    assert not re.search("So|He", replaced("Mr So and Dr. He"))
    for same in ["12 Elm Dr. The house is big. The garden", "on Main Dr. It is", "Sr. El perro", "on Elm Dr. The End"]:
        assert replaced(same) == same
    assert re.fullmatch(r"Mrs (?!May)\w+ left in May 2024, on May 3\. (?!May)\w+ came back", replaced("Mrs May left in May 2024, on May 3. May came back"))
    assert re.fullmatch("my name is (?!Aisha)\\w+ (?!Khan)\\w+, Herr \\w+ (?!Adler)\\w+", replaced("my name is Aisha Khan, Herr Von Adler"))
    for number in ["06 12 34 56 78", "0612345678", "030 1234567", "(030) 1234567", "0171/1234567", "020 7946 0958",
                   "612 345 678", "91 234 56 78", "912 34 56 78", "212 555 0101", "1-212-555-0101"]:
        assert [(a, b, k) for a, b, k, _ in surrogates.entities_of(f"call {number}.")] == [(5, 5 + len(number), "phone")], number
    for other in ["01.02.2024", "2024-01-02 10:20:30", "0.1234567890", "1 234 567 890", "page 100 200"]:
        assert not surrogates.entities_of(f"on {other}."), other


def test_parts_link_across_a_long_address(spark):
    """An address that holds hundreds of random-looking strings still links to the one after it.

    The strings are made up for the test.
    """
    address = "https://" + ",".join(["Ab1" + "c" * 20] * 400)
    docs = spark.createDataFrame([(1, f"{address} Zz9{'d' * 20}")], "doc_id long, text string")
    found = secrets.find_secrets(docs).first().secrets
    kinds = [(secrets.KINDS[s.kind], s.start) for s in found]
    assert ("endpoint", 0) in kinds and ("bare", len(address) + 1) in kinds
