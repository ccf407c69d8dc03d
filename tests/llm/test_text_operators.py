"""The text operators against brute-force versions. All texts here are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from tickwell.llm import archives, contamination, conversations, language, near_duplicates, packing, pseudonyms, quality_ledger, quality_model, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, row string, bucket long, label int"


def made_up_texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [prose(rng.randint(1, 200)) for _ in range(40)]
    passage = prose(30)
    texts += [f"{prose(20)} {passage}\n{prose(15)}" for _ in range(6)]
    near = texts[0].split(" ") + prose(150).split(" ")
    texts += [" ".join(near[:i] + ["changed"] + near[i + 1 :]) for i in (3, 70, 120)] + [texts[5]] * 3
    return texts + [None, "", " \n\t ", "one", "x " * 60, "a b " * 40, "tab\tand\x0bother\x0cspace", "l" * 5000, texts[7].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "r", i, 1) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_quality_measures(docs, nothing):
    got = {row["doc_id"]: row for row in quality_ledger.ledger(quality_ledger.measure(docs)).collect()}
    for i, text in enumerate(made_up_texts()):
        words, covered = words_of(text), set()
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = collections.Counter(windows)
        for j, window in enumerate(windows):
            if often[window] > 1:
                covered.update(range(j, j + 5))
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert want == tuple(got[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")), text
        assert (got[i]["failures"] & 3) == (len(words) < 10) + 2 * (100 * len(covered) > 20 * len(words))
    assert quality_ledger.keep_passing(docs).columns == docs.columns
    assert quality_ledger.keep_passing(nothing).count() == 0


def test_insults_are_learned_in_every_language(spark):
    # Made-up texts; "blödkopf" and "dreckskerl" stand for insults that no list names.
    plain = "das ist ein ganz normaler satz über das wetter in der stadt nummer"
    texts = [f"{plain} {i}" for i in range(8)] + [f"{plain} {i}, du Blödkopf! DRECKSKERL." for i in range(8, 12)]
    rows = [(i, text, int(i >= 8)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = quality_ledger.learn_insults(docs.drop("toxic"), docs.filter("doc_id < 11").select("doc_id", "toxic"))
    assert set(learned) - set(quality_ledger.INSULTS) == {"blödkopf", "dreckskerl", "du"}
    kept = quality_ledger.keep_passing(docs, insults=learned).collect()
    assert sorted(row["doc_id"] for row in kept) == list(range(8))


def test_ablations_count_documents_only_one_rule_rejects(spark):
    book = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,)], "failures long")
    got = {(r["policy"], r["rule"]): (r["failed"], r["rejected_alone"]) for r in quality_ledger.ablations(book).collect()}
    assert got["base", "few_words"] == (2, 1)
    assert got["base", "repeated_passages"] == (3, 2)


def test_pseudonyms_keep_format_and_links(spark):
    values = ["4111 1111 1111 1111", "+1 (689) 555-1175", "46.185.180.196", "2024-02-29", "123-45-6789"]
    untouched = ["4111 1111 1111 1112", "2024-02-30", "999.1.1.1", "version 3.0 of 2024", "", None]
    rows = [(i, v if v is None else f"a {v}, b {v}") for i, v in enumerate([*values, *untouched])]
    got = [r["text"] for r in pseudonyms.pseudonymize_documents(spark.createDataFrame(rows, "i int, text string")).orderBy("i").collect()]
    for value, text in zip(values, got):
        first, second = re.fullmatch(r"a (.*), b (.*)", text).groups()
        assert first == second != value
        assert re.sub(r"\d+", "9", first) == re.sub(r"\d+", "9", value)
    assert got[len(values) :] == [text for _, text in rows[len(values) :]]
    card = [int(c) for c in got[0].split(",")[0] if c.isdigit()][::-1]
    assert (sum(card[::2]) + sum(sum(divmod(2 * d, 10)) for d in card[1::2])) % 10 == 0


def test_phones_and_dates_of_several_countries(spark):
    # Made-up numbers.
    phones = ["555 123 4567", "+1 555 123 4567", "+14155552671", "+49 30 12345678", "+33 1 23 45 67 89", "01 23 45 67 89", "030 12345678"]
    dates = ["31.12.1990", "12/31/1990", "31/12/1990", "1.5.1990"]
    days = [f"{day}/{month}/1990" for month in range(1, 13) for day in range(1, 29)]
    values = [*phones, *dates, "31.02.1990", *days]
    rows = [(i, f"on {value}, then") for i, value in enumerate(values)]
    got = [r["text"][3:-6] for r in pseudonyms.pseudonymize_documents(spark.createDataFrame(rows, "i int, text string")).orderBy("i").collect()]
    new = dict(zip(values, got))
    for value in phones:
        assert new[value] != value and re.sub(r"\d", "9", new[value]) == re.sub(r"\d", "9", value)
    assert [new[p][:3] for p in phones[1:5]] == ["+1 ", "+1" + new[phones[2]][2], "+49", "+33"]
    for value in dates:
        assert new[value] != value and re.sub(r"\d+", "9", new[value]) == re.sub(r"\d+", "9", value)
    assert int(new["12/31/1990"][:2]) <= 12 < int(new["31/12/1990"][:2])
    assert new["31.02.1990"] == "31.02.1990"
    assert len({new[day] for day in days}) == len(days)


def test_cards_beside_short_numbers(spark):
    # Test card numbers with made-up neighbours.
    grouped, other, long = "4111 1111 1111 1111", "3782 822463 10005", "4111111111111111"
    forms = ["{} 12/27", "{} 123", "{}-12/27", "12 {}", "2027 {} 12", "{} 555-123-4567", "{}"]
    rows = [(i, form.format(card), form, card) for i, (form, card) in enumerate(itertools.product(forms, (grouped, other, long)))]
    rows.append((len(rows), "6304 0000 0000 0000 000", "{}", "6304 0000 0000 0000 000"))
    got = pseudonyms.pseudonymize_documents(spark.createDataFrame(rows, "i int, text string, form string, card string")).collect()
    alone = {row["card"]: row["text"] for row in got if row["form"] == "{}"}
    assert all(card != text for card, text in alone.items())
    for row in got:
        if "555" in row["form"]:
            assert row["text"].startswith(alone[row["card"]] + " ")
        else:
            assert row["text"] == row["form"].format(alone[row["card"]])


def test_accounts_addresses_and_keys(spark):
    # Example account numbers of several countries, documentation addresses and made-up names.
    ibans = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "ES91 2100 0418 4502 0005 1332", "FR14 2004 1010 0505 0001 3M02 606"]
    others = ["josé.núñez@exämple.com", "2001:db8:0:1:1:1:1:1", "fe80::1ff:fe23:4567:890a", "612 345 678", "612 34 56 78"]
    untouched = ["DE88 3704 0044 0532 0130 00", "version 1.2.3.4", "v1.2.3.4", "add::bad", "12:34:56", "std::vector<int>"]
    rows = [(i, f"to {value} NOW") for i, value in enumerate([*ibans, *others, *untouched])]
    docs = spark.createDataFrame(rows, "i int, text string")
    texts = lambda key: [r["text"][3:-4] for r in pseudonyms.pseudonymize_documents(docs, key).orderBy("i").collect()]
    got = texts("one")
    for old, new in zip(ibans, got):
        letters = lambda text: re.sub(r"\d", "9", text)
        assert old != new and letters(old) == letters(new)
        compact = new.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    assert all(old != new for old, new in zip(others, got[len(ibans) :]))
    assert got[-len(untouched) :] == untouched
    assert got == texts("one") and got[0] != texts("two")[0]
    assert texts(None)[0] != texts(None)[0]
    spark.conf.set(pseudonyms.KEY_SETTING, "one")
    assert texts(None) == got
    spark.conf.unset(pseudonyms.KEY_SETTING)


def test_digit_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    got = numbers.select(pseudonyms.permute_digits(F.col("n"), "key", "test").alias("p"))
    assert got.distinct().filter(F.length("p") == 3).count() == 1000


def test_repeat_removal(docs, nothing):
    first: dict[tuple, int] = {}
    texts = [words_of(text) for text in made_up_texts()]
    for i, words in enumerate(texts):
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j : j + 13]), i)
    got = {row["doc_id"]: row for row in repeats.remove_repeats(docs).collect()}
    for i, words in enumerate(texts):
        hit = {k for j in range(len(words) - 12) if first[tuple(words[j : j + 13])] < i for k in range(j, j + 13)}
        kept = " ".join(word for j, word in enumerate(words) if j not in hit)
        assert (len(words), len(hit), kept) == (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"])
    assert repeats.remove_repeats(nothing).count() == 0


def test_repeat_removal_of_short_texts_and_repeated_ids(spark):
    long = " ".join(f"word{i}" for i in range(40))
    rows = [(2, long), (2, "five words and no more"), (1, long), (1, "other"), (4, "a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in repeats.remove_repeats(docs.coalesce(1)).collect())
    assert got == [(1, 1, 0, "other"), (1, 40, 0, long), (2, 5, 0, rows[1][1]), (2, 40, 40, ""), (4, 5, 0, "a b c d e")]
    for row in rows[3:]:
        assert repeats.remove_repeats(spark.createDataFrame([row], "doc_id long, text string")).first()["kept"] == row[1]


def test_near_duplicate_classes(docs, nothing):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = words_of(text)
        if words:
            sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))}
    label = {i: i for i in range(len(made_up_texts()))}
    for _ in range(4):
        for a, b in itertools.combinations(sets, 2):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()} == label
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(label.values()))
    assert near_duplicates.duplicate_classes(nothing).count() == 0


def test_long_words_do_not_hide_near_duplicates(spark):
    rng = random.Random(3)
    rows = []
    for pair in range(60):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
        for side in (0, 1):
            words[30] = "".join(rng.choices("0123456789abcdef", k=10_000))  # such as an embedded image
            rows.append((2 * pair + side, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.SIMILARITY < 51 / 61  # the similarity of each pair
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()} == {i: i - i % 2 for i in range(120)}


def test_no_link_is_lost_in_buckets_with_several_classes(spark):
    # Copies of one text with up to six words changed, most of them too different to be linked.
    rng = random.Random(8)
    sets = {}
    for i in range(150):
        words = list(range(60 + i % 3))
        for at in rng.sample(range(60), rng.randint(0, 6)):
            words[at] = rng.randint(100, 130)
        sets[i] = {hash(tuple(words[j : j + 5])) % 2**31 for j in range(len(words) - 4)}
    classes = {i: i % 40 for i in sets}
    packed = [(i, bytearray(b"".join(key.to_bytes(4, "little") for key in sorted(keys)))) for i, keys in sets.items()]
    members = spark.createDataFrame([(i, 0, 7) for i in sets] + [(1, 1, 9), (2, 1, 9)], "doc_id long, band int, key long")
    labels = spark.createDataFrame(list(classes.items()), "node long, component long")
    pairs = near_duplicates._unmerged_pairs(members, labels, spark.createDataFrame(packed, "doc_id long, shingles binary"))
    got = {tuple(row) for row in pairs.collect()}
    apart = [pair for pair in itertools.combinations(sets, 2) if classes[pair[0]] != classes[pair[1]]]
    links = {(a, b) for a, b in apart if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert links and links <= got and len(got) < len(apart) / 2


def test_contamination(spark, docs, nothing):
    texts = made_up_texts()
    items = [(1, texts[41]), (2, "one"), (2, "one"), (3, None), (4, "..."), (5, " ".join(words_of(texts[8])[:7])), (None, texts[9])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    windows = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        for j in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[j : j + 13])].add(item)
    got = {row["doc_id"]: row for row in contamination.find_contamination(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for n in {len(window) for window in windows}:
            for j in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[j : j + n])):
                    hit.update(range(j, j + n))
                    found |= owners
        want = (len(words), len(hit), sorted(str(item) for item in found if item is not None))
        assert want == (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]), text
    assert contamination.drop_contaminated(nothing, benchmark).count() == 0
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_packing_round_trip(docs, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    vocabulary = f"{folder}/byte_bpe_50k.tiktoken"
    pieces = packing.pack_documents(docs, vocabulary).collect()
    for i, text in enumerate(made_up_texts()):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for piece in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"]):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at : at + piece["length"]])
            assert (piece["start"], piece["ids_crc32"], piece["doc_tokens"]) == (at, zlib.crc32(part), len(ids))
            at += piece["length"]
        assert at == len(ids)
    sequences = collections.defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for parts in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(parts)))
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= packing.LONGEST and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(nothing, vocabulary).count() == 0


def test_each_tier_is_packed_into_windows_of_its_length():
    rng = random.Random(2)
    pieces = [(int(2 ** rng.uniform(5, 8 if doc % 10 else 11)), doc, 0) for doc in range(3000)]
    lengths = {}
    for tiers in [(256, 512, 1024, 2048), (2048,), (64, 2048)]:
        windows = list(packing.fill_windows(pieces, tiers))
        sizes = collections.Counter(sum(length for length, _, _ in window) for window in windows)
        lengths[tiers] = sizes
        assert sum(count for size, count in sizes.items() if size not in tiers) <= 11  # the last one's rest
        parts = collections.defaultdict(list)
        for length, doc, start in itertools.chain(*windows):
            parts[doc].append((start, length))
        for length, doc, _ in pieces:  # every token once
            ends = list(itertools.accumulate(part for _, part in sorted(parts[doc])))
            assert [start for start, _ in sorted(parts[doc])] == [0, *ends[:-1]] and ends[-1] == length
    assert lengths[256, 512, 1024, 2048][256] > 100 and lengths[256, 512, 1024, 2048][2048] > 30
    assert set(lengths[64, 2048]) >= {64, 2048} and lengths[2048,][2048] > lengths[64, 2048][2048]
    assert list(packing.fill_windows([])) == []


def test_word_by_word_encoding_equals_whole_texts():
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(1)
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    vocabulary = f"{folder}/byte_bpe_50k.tiktoken"
    encoder = packing.WordEncoder(packing.read_ranks(vocabulary), packing.read_added_tokens(vocabulary))
    assert encoder.ids("a <|endoftext|> b").tolist().count(50256) == 1
    parts = [" ", "  ", "\n", "\t", "\xa0", "a", "The", "'s", "'", "12", ".", "!!", "é", "中", "<|endoftext|>", "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert encoder.ids(text).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], repr(text)


def greedy_phrases(text: str, training: str) -> int:
    count, at = 0, 0
    while at < len(text):
        length = 1
        while at + length < len(text) and text[at : at + length + 1] in training:
            length += 1
        count, at = count + 1, at + length
    return count


def test_cross_parsing_counts_longest_matches():
    import pyarrow as pa

    training = "abracadabra" * 3 + "bcd"
    parser = language.CrossParser({"x": [training], "y": ["zyzzyva"]})
    texts = ["abrabcd", "dcba", "", "zzzyz", "aBra"]
    letters, phrases = parser.phrases(pa.array([*texts, None]))
    assert letters.tolist() == [7, 4, 0, 5, 4, 0]
    assert phrases[:4, 0].tolist() == [greedy_phrases(t, training) for t in texts[:2]] + [0, 5]
    assert parser.predict(pa.array(["...", None, "zyz"]))[0] == ["und", "und", "y"]


def test_ten_languages_with_large_alphabets():
    # Made-up sentences; Chinese, Japanese and Korean have more letters than all others together.
    import pyarrow as pa

    sentences = {
        "de": "der Hund läuft schnell über die Straße und sucht seinen Ball", "en": "the dog runs quickly across the street and looks for its ball",
        "fr": "le chien court vite dans la rue et cherche sa balle", "es": "el perro corre rápido por la calle y busca su pelota",
        "ru": "собака быстро бежит по улице и ищет свой мяч", "el": "ο σκύλος τρέχει γρήγορα στον δρόμο και ψάχνει την μπάλα του",
        "ar": "يركض الكلب بسرعة في الشارع ويبحث عن كرته", "zh": "那只狗在街上快速奔跑寻找它的球然后回家吃饭睡觉",
        "ja": "犬は通りを速く走ってボールを探していますそれから家に帰ります", "ko": "개가 거리를 빠르게 달리며 공을 찾고 그리고 집에 갑니다",
    }
    filler = {"zh": range(0x4E00, 0x5A00), "ja": range(0x5A00, 0x6600), "ko": range(0xAC00, 0xB800)}
    parser = language.CrossParser({lang: ["".join(map(chr, filler.get(lang, ()))), text] for lang, text in sentences.items()})
    parts = [text[len(text) // 3 :] for text in sentences.values()]
    assert parser.predict(pa.array(parts))[0] == sorted(sentences, key=list(sentences).index)


def test_languages_of_short_and_of_long_texts_are_learned(spark):
    rows = [(i, "kurze Sätze", "de") for i in range(5)] + [(9, "several words of English prose " * 2000, "en"), (10, None, "fr"), (11, "", "fr"), (12, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    parser = language.train(docs)
    assert parser.languages == ["de", "en"]
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, parser).collect()}
    assert [got[i] for i in (0, 9, 10, 11)] == ["de", "en", "und", "und"]
    nothing = language.train(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_languages_and_quality_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    documents = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = [r for r in language.run_language_identification(spark, tables).collect() if r["held_out"]]
    right = [r["lang_pred"] == documents[r["doc_id"]] for r in found if documents[r["doc_id"]]]
    assert sum(right) >= 0.97 * len(right)
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    scored = [r for r in quality_model.run_quality_scores(spark, tables).collect() if r["held_out"] and r["doc_id"] in labels]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in scored) >= 0.95 * len(scored)


def test_archives_round_trip(spark, tmp_path):
    long_page = "<p>é</p>" * 300_000
    pages = [(1, "http://a", "x" * 150), (2, None, "short"), (3, "http://b\r\nX: y", "short"), (4, "http://c", "x" * 150), (5, "http://d", None), (6, "http://e", long_page), (7, "", long_page)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    chunks = archives.read_archives(archives.write_archives(archives.plan_records(table), str(tmp_path)))
    rows = sorted(chunks.collect(), key=lambda r: (r["page_id"], r["chunk"]))
    stored = collections.defaultdict(bytes)
    for row in rows:
        stored[row["page_id"]] += row["data"]
        if row["record_type"] == "response":
            assert row["digest"] == hashlib.sha256(stored[row["page_id"]]).hexdigest()
    assert max(len(row["data"]) for row in rows) <= archives.CHUNK_BYTES and sum(row["page_id"] == 6 for row in rows) > 1
    got = {r["page_id"]: r for r in archives.archived_payloads(chunks).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (got[page]["payload_bytes"], got[page]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {p: r["refers_to"] for p, r in got.items()} == {1: None, 2: None, 3: None, 4: 1, 5: None, 6: None, 7: 6}


def test_snapshots_collapse_to_the_longest_conversation(spark):
    # Made-up chat turns: 2 continues 1, 3 equals 2, 4 has the same turns in another order, 5 is empty of text.
    hello, reply, thanks = ("user", "hello"), ("assistant", "hi"), ("user", "thanks")
    logs = {1: [hello, reply], 2: [hello, reply, thanks], 3: [hello, reply, thanks], 4: [reply, hello], 5: [(None, None)]}
    rows = [(conv, i, *turn) for conv, turns in logs.items() for i, turn in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost")]
    got = {r["conv_id"]: r for r in conversations.collapse_snapshots(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {2, 4, 5}
    assert got[2]["n_turns"] == 3
    assert got[4]["text"] == "<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user\nhello<|im_end|>\n"
