"""Format-preserving pseudonyms for personal data in texts.

Card and bank account numbers, phone numbers, IP addresses, social security numbers and dates are
found, validated, and permuted within their own format by a keyed Feistel network:
a card number becomes another valid card number, a date another date. The mapping
is one-to-one under a key, so equal values stay equal across documents and different
values stay different. E-mail addresses, IPv6 addresses and credentials, which have no small
numeric domain, get keyed digests in their own alphabet. Only built-in column functions run.

Whoever knows the key can undo the permutations, so it is never part of the code: jobs take
it from the Spark setting ``spark.tickwell.pseudonym.key``. Without one, each run draws its
own, and pseudonyms of different runs cannot be linked.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.columns import let
from tickwell.sources.raw import table_path

# Each form is anchored so that a search never restarts inside a run it has rejected.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}"
# Country, check digits and an account in groups of four; only the first group may be all letters.
IBAN = (
    r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}[ ]?[A-Z0-9]{4}(?:[ ]?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}"
    r"(?:[ ]?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
)
# An unbroken card number or one in the usual groups, 4-4-4-4 or 4-6-5. A short number after it may be its end or
# its neighbour, which the check digit decides. Other groupings count where no usual one starts among them.
USUAL_CARD = r"(?:\d{13,19}|(?:[3-6]\d|2[2-7])\d{2}(?:[ -]\d{4}[ -]\d{4}[ -]\d{4}|[ -]\d{6}[ -]\d{5}))(?!\d)"
CARD = (
    rf"(?<![\d.-])(?:{USUAL_CARD}(?:[ -]\d{{1,3}}(?![ ./-]?\d))?"
    rf"|(?!(?:\d{{1,12}}[ -]){{1,6}}{USUAL_CARD})\d(?:[ -]?\d){{12,18}})(?![\d-])"
)
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d{2})"
_DIGIT = r"(?:[ .-]?\(?\d\)?)"
# North American numbers, which must not take the first group of a card number; international ones, of known length
# where the country has one; French and German ones with their leading zero; Spanish ones of nine digits.
PHONE = (
    r"(?<![\d.-])(?:\+?(?:\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![ -]\d{4}[ -]\d{4})"
    rf"|\+1{_DIGIT}{{10}}|\+3[34]{_DIGIT}{{9}}|\+{COUNTRY}{_DIGIT}{{6,12}}"
    r"|0[1-9](?:[ .-]\d{2}){4}|0\d{2,4}[ /]\d{6,8}|[679]\d{2}(?: \d{3} \d{3}|(?: \d{2}){3})(?! \d))(?!\d)"
)
ADDRESS = r"(?<![\d.])(?<!(?i:version|release|v)[ ]{0,1})\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
# Eight groups, or fewer around one double colon; a digit tells them from names such as abc::def.
ADDRESS_V6 = (
    r"(?<![\p{L}\p{N}:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])"
)
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
# Day and month in either order, then the year.
WRITTEN_DATE = r"(?<![\d./-])\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4}(?![\d/-]|\.\d)"
# A cloud access key, or the value after a word that announces a secret.
CREDENTIAL = r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])|(?<=(?i:password|passwd|secret|token|api_key)[ ]{0,1}[=:][ ]{0,1}[\"']{0,1})[A-Za-z0-9+/_-]{8,128}"
ANY = "|".join((EMAIL, CREDENTIAL, IBAN, ADDRESS_V6, DATE, WRITTEN_DATE, SOCIAL, ADDRESS, PHONE, CARD))

KEY_SETTING = "spark.tickwell.pseudonym.key"

FIRST_DAY = "1900-01-01"
# 270 * 271 days: dates from 1900-01-01 to 2100-05-03 map onto each other.
DAY_FACTORS = (270, 271)
ROUNDS = 8


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, label: str) -> Column:
    """A keyed permutation of the pairs below (left_size, right_size), as a struct of both halves."""

    def keyed(i: Column, half: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(label), i.cast("string"), half.cast("string")), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    def turn(pair: Column, i: Column) -> Column:
        moved_left = F.pmod(pair["left"] + keyed(i, pair["right"], left_size), left_size)
        moved_right = F.pmod(pair["right"] + keyed(i, pair["left"], right_size), right_size)
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, moved_left).otherwise(pair["left"]).alias("left"),
            F.when(odd, pair["right"]).otherwise(moved_right).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_digits(digits: Column, key: str, label: str) -> Column:
    """Another digit string of the same length (2 to 18 digits), one-to-one under the key."""
    cut = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - cut
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    halves = feistel(F.substring(digits, F.lit(1), cut), F.substring(digits, cut + 1, rest), size(cut), size(rest), key, label)
    return let(halves, lambda p: F.concat(F.lpad(p["left"].cast("string"), cut, "0"), F.lpad(p["right"].cast("string"), rest, "0")))


def luhn_check_digit(payload: Column) -> Column:
    """The digit that completes a card number."""

    def step(total: Column, i: Column) -> Column:
        digit = F.substring(payload, F.length(payload) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(0), F.length(payload) - 1), F.lit(0), step)
    return ((10 - total % 10) % 10).cast("string")


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, its other characters kept."""

    def put(character: Column, i: Column) -> Column:
        at = F.length(digits_of(F.substring(value, F.lit(1), i + 1)))
        return F.when(character.rlike(r"\d"), F.substring(digits, at, F.lit(1))).otherwise(character)

    return F.array_join(F.transform(F.split(value, ""), put), "")


def _card(value: Column, key: str) -> Column:
    """The card number changes; a short number beside it stays."""
    payload = lambda digits: F.substring(digits, F.lit(1), F.length(digits) - 1)
    valid = lambda digits: (F.length(digits) >= 13) & (luhn_check_digit(payload(digits)) == F.right(digits, F.lit(1)))

    def renumber(both: Column) -> Column:
        digits = both["digits"]
        card = F.when(valid(both["usual"]), both["usual"]).when((F.length(digits) <= 19) & valid(digits), digits)

        def replaced(card: Column) -> Column:
            other = let(permute_digits(payload(card), key, "card"), lambda p: F.concat(p, luhn_check_digit(p)))
            return F.when(card.isNull(), value).otherwise(refill(value, F.concat(other, F.substring(digits, F.length(card) + 1, F.length(digits)))))

        return let(card, replaced)

    usual = digits_of(F.regexp_extract(value, f"^{USUAL_CARD}", 0))
    return let(F.struct(digits_of(value).alias("digits"), usual.alias("usual")), renumber)


def _remainder_97(characters: Column) -> Column:
    """A string of digits and letters (A is 10, Z is 35) as a number, modulo 97."""

    def step(rest: Column, character: Column) -> Column:
        number = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), character) - 1
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.split(characters, ""), F.lit(0), step)


def _bank_account(value: Column, key: str) -> Column:
    """The last 18 digits of the account change and the check digits with them; a short group beside it stays."""
    compact = lambda iban: F.replace(iban, F.lit(" "), F.lit(""))
    country, account = lambda iban: F.left(iban, F.lit(2)), lambda iban: F.substring(iban, F.lit(5), F.length(iban))
    valid = lambda iban: _remainder_97(F.concat(account(iban), F.left(iban, F.lit(4)))) == 1

    def renumber(found: Column) -> Column:
        iban = compact(found)
        digits = digits_of(account(iban))
        moved = F.greatest(F.length(digits) - 18, F.lit(0))
        changed = F.concat(F.left(digits, moved), permute_digits(F.substring(digits, moved + 1, F.length(digits)), key, "account"))

        def checked(other: Column) -> Column:
            check = 98 - _remainder_97(F.concat(refill(account(iban), other), country(iban), F.lit("00")))
            return F.concat(refill(found, F.concat(F.lpad(check.cast("string"), 2, "0"), other)), F.substring(value, F.length(found) + 1, F.length(value)))

        return F.when(found.isNull(), value).otherwise(let(changed, checked))

    shorter = F.regexp_replace(value, "[ ][A-Z0-9]{1,3}$", "")
    return let(F.when(valid(compact(value)), value).when(valid(compact(shorter)), shorter), renumber)


def _phone(value: Column, key: str) -> Column:
    """The national number changes; a country code or leading zero stays."""

    def renumber(digits: Column) -> Column:
        abroad = F.regexp_extract(digits, f"^{COUNTRY}", 0)
        before_ten = F.substring(digits, F.lit(1), F.length(digits) - 10)
        country = F.when(value.startswith("+"), abroad).when(value.startswith("0"), F.lit("0")).otherwise(before_ten)
        local = lambda start: F.substring(digits, F.length(start) + 1, F.length(digits))
        return let(country, lambda start: refill(value, F.concat(start, permute_digits(local(start), key, "phone"))))

    return let(digits_of(value), renumber)


def _address(value: Column, key: str) -> Column:
    def renumber(parts: Column) -> Column:
        half = lambda i: parts[i].cast("long") * 256 + parts[i + 1].cast("long")
        moved = feistel(half(0), half(2), F.lit(65536), F.lit(65536), key, "address")
        octets = lambda h: [F.floor(h / 256).cast("string"), (h % 256).cast("string")]
        joined = let(moved, lambda p: F.concat_ws(".", *octets(p["left"]), *octets(p["right"])))
        return F.when(F.exists(parts, lambda p: p.cast("int") > 255), value).otherwise(joined)

    return let(F.split(value, r"\."), renumber)


def _day_number(iso: Column) -> Column:
    """Days since FIRST_DAY; NULL where there is no such date."""
    return F.datediff(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))


def _date_at(day: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))


def _move_day(day: Column, key: str) -> Column:
    size, other = DAY_FACTORS
    moved = feistel(F.floor(day / other), day % other, F.lit(size), F.lit(other), key, "date")
    return let(moved, lambda p: p["left"] * other + p["right"])


def _in_range(day: Column) -> Column:
    return day.between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1)


def _date(value: Column, key: str) -> Column:
    return let(_day_number(value), lambda day: F.when(_in_range(day), _date_at(_move_day(day, key)).cast("string")).otherwise(value))


def _written_date(value: Column, key: str) -> Column:
    """Dots put the day first, other marks the month, unless only the other order is a date.

    Dates in the other order have a day above 12. They are moved until they have one again, so
    that the new text reads in the same order and different dates stay different.
    """
    two = lambda number: F.lpad(number, 2, "0")

    def renumber(parts: Column) -> Column:
        day_first = _day_number(F.concat_ws("-", parts[2], two(parts[1]), two(parts[0])))
        month_first = _day_number(F.concat_ws("-", parts[2], two(parts[0]), two(parts[1])))
        dots = value.contains(".")
        usual, other = F.when(dots, day_first).otherwise(month_first), F.when(dots, month_first).otherwise(day_first)
        start = F.struct(F.coalesce(usual, other).cast("long").alias("day"), usual.isNotNull().alias("usual"))

        def moved(read: Column) -> Column:
            def step(at: Column, _: Column) -> Column:
                done = lambda day: read["usual"] | (F.dayofmonth(_date_at(day)) > 12)
                return F.when(at["done"], at).otherwise(let(_move_day(at["day"], key), lambda day: F.struct(day.alias("day"), done(day).alias("done"))))

            first = F.struct(read["day"].alias("day"), F.lit(False).alias("done"))
            date = _date_at(F.aggregate(F.sequence(F.lit(1), F.lit(64)), first, step)["day"])
            short = (F.length(parts[0]) == 1) | (F.length(parts[1]) == 1)

            def written(date: Column) -> Column:
                number = lambda n: F.when(short, n.cast("string")).otherwise(two(n.cast("string")))
                day, month = number(F.dayofmonth(date)), number(F.month(date))
                mark = F.substring(value, F.length(parts[0]) + 1, F.lit(1))
                leads = read["usual"] == dots
                return F.concat(F.when(leads, day).otherwise(month), mark, F.when(leads, month).otherwise(day), mark, F.year(date).cast("string"))

            return F.when(_in_range(read["day"]), let(date, written)).otherwise(value)

        return let(start, moved)

    return let(F.split(value, "[./-]"), renumber)


def _digest(value: Column, key: str, label: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(label), value), 256)


def _credential(value: Column, key: str) -> Column:
    digest = _digest(value, key, "credential")
    cloud = F.concat(F.lit("AKIA"), F.upper(F.substring(digest, 1, 16)))
    long_enough = F.repeat(digest, F.lit(2))
    return F.when(value.startswith("AKIA"), cloud).otherwise(F.substring(long_enough, F.lit(1), F.length(value)))


def _address_v6(value: Column, key: str) -> Column:
    """An address in the range kept for documentation."""
    groups = F.regexp_replace(F.substring(_digest(F.lower(value), key, "address"), 1, 24), "(....)(?=.)", "$1:")
    return F.concat(F.lit("2001:db8:"), groups)


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of one found value; a value that fails its form's validation stays."""
    whole = lambda form: value.rlike(f"^(?:{form})$")
    email = F.concat(F.substring(_digest(F.lower(value), key, "email"), 1, 12), F.lit("@example.invalid"))
    return (
        F.when(value.contains("@"), email)
        .when(whole(IBAN), _bank_account(value, key))
        .when(whole(ADDRESS_V6), _address_v6(value, key))
        .when(whole(DATE), F.coalesce(_date(value, key), value))
        .when(whole(WRITTEN_DATE), F.coalesce(_written_date(value, key), value))
        .when(whole(SOCIAL), refill(value, permute_digits(digits_of(value), key, "social")))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(PHONE), _phone(value, key))
        .when(whole(CARD), _card(value, key))
        .otherwise(_credential(value, key))
    )


def pseudonymize(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced; NULL stays NULL, other text is unchanged."""

    def rebuilt(found: Column) -> Column:
        between = F.split(text, ANY, -1)
        changed = F.transform(found, lambda value: pseudonym(value, key))
        woven = F.zip_with(between, changed, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
        return F.when(F.size(found) == 0, text).otherwise(F.array_join(woven, ""))

    # Every form holds a digit, an @ sign or one of the words that announce a secret.
    worth_a_search = text.rlike(r"[0-9@]|(?i:password|passwd|secret|token|api_key)[ ]?[=:]")
    return F.when(worth_a_search, let(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), rebuilt)).otherwise(text)


def pseudonym_key(spark: SparkSession) -> str:
    """The key of the session's settings, or a new random one."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymize_documents(docs: DataFrame, key: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in its text column; all other columns and rows stay as they are."""
    return docs.withColumn(text, pseudonymize(F.col(text), key or pseudonym_key(docs.sparkSession)))


def run_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data, and whether its text changed."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    both = docs.withColumn("new_text", pseudonymize(F.col("text"), pseudonym_key(spark)))
    return both.select("doc_id", F.col("new_text").alias("text"), (~F.col("text").eqNullSafe(F.col("new_text"))).alias("changed"))
