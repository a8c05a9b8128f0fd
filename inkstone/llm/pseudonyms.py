"""Replace personal numbers, dates and e-mail names in text by keyed pseudonyms of the same format.

Each value is validated (check digits, number ranges, calendar), mapped to two numbers and permuted by a Feistel
network over exactly the valid values of its format. Equal values thus get equal pseudonyms in every document, different
ones never share one, and the pseudonym is valid itself. Everything is built of Spark SQL functions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.sources.tables import read_table

ROUNDS = 8
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4 = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4}"
SOCIAL = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
AMERICAN = r"(?:1(?:[ .-]|(?=\()))?\(?[2-9][0-9]{2}(?:\)[ .-]?|[ .-])[2-9][0-9]{2}[ .-][0-9]{4}"
#: Values that may follow a number after one space; a number never runs on into them.
DOTTED = rf"[\w.%+-]+@|(?:{IPV4}|{DATE}|{SOCIAL})(?![\w-])"
FOURS = r"[0-9]{4}(?:[ -][0-9]{4}){3}(?:(?:[ -][0-9]{4}){4})*+(?![ -][0-9]{4}(?![0-9-]))"
NEXT = rf"{DOTTED}|{AMERICAN}(?![\w-])|[0-9]{{13}}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4}}|{FOURS}"
#: Country codes by the number of digits after them, where all numbers of a country have equally many.
PLANS = {10: "1|7|30|44|52|57|90|91", 9: "27|33|34|40|41|48|56|61|351|380|420|421", 8: "45|47|65|852"}
FIXED = "|".join(rf"(?:{codes})(?:[ .()-]{{0,2}}[0-9]){{{n}}}" for n, codes in PLANS.items())
#: Elsewhere 8 to 15 digits; a part of five digits or more is the last, but for an extension after a hyphen.
VARIED = (rf"[0-9](?:[0-9]|[ .()-]{{1,2}}(?!{DOTTED})[0-9]){{7}}"
          rf"(?:[0-9]|(?:-|(?<![0-9]{{5}})[ .()-]{{1,2}})(?!{NEXT})[0-9]){{0,7}}")
PHONE = rf"\+(?:(?:{FIXED})(?![\w-])|{VARIED})|{AMERICAN}"
#: A run of digits that holds a card number, perhaps with a short number before or after it.
CARD = (rf"[0-9](?:[0-9]|[ -](?!{DOTTED}|{AMERICAN}(?![\w-]))[0-9]){{12}}"
        rf"(?:[0-9]|(?<![0-9]{{5}})[ -](?!{NEXT})[0-9]){{0,10}}")
#: Candidates for all formats; which one a match has is settled by its own pattern and checks.
CANDIDATE = rf"{EMAIL}|(?<![\w.+-])(?:{IPV4}|{DATE}|{SOCIAL}|{PHONE}|{CARD})(?![\w-])"


def _feistel(kind: str, key: str, left: str, right: str, lefts: str, rights: str) -> str:
    """SQL for a keyed permutation of the pairs (left, right) below (lefts, rights), as a struct ``l, r``.

    Rounds take turns in adding a hash of one half to the other, modulo the number of its values.
    """
    shift = lambda half: f"cast(conv(left(sha2(concat_ws('|', '{key}', '{kind}', i, {half}), 256), 15), 16, 10) as bigint)"
    return (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('l', cast({left} as bigint), 'r', cast({right} as bigint)), (s, i) -> "
        f"named_struct('l', if(i % 2 = 1, pmod(s.l + pmod({shift('s.r')}, {lefts}), {lefts}), s.l), "
        f"'r', if(i % 2 = 0, pmod(s.r + pmod({shift('s.l')}, {rights}), {rights}), s.r)))"
    )


def _let(value: str, name: str, body: str) -> str:
    """SQL that names a value, so that it is worked out once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _refill(shape: str, digits: str) -> str:
    """SQL that writes ``digits`` in place of the digits of ``shape``, keeping what stands between them."""
    return (f"aggregate(split({shape}, ''), named_struct('t', '', 'n', 0), (s, c) -> if(c rlike '[0-9]', "
            f"named_struct('t', s.t || substr({digits}, s.n + 1, 1), 'n', s.n + 1), named_struct('t', s.t || c, 'n', s.n)), s -> s.t)")


def _luhn_sum(digits: str, doubled: int) -> str:
    """SQL for the Luhn sum; every second digit from the right counts double, the last one if ``doubled`` is 1."""
    return (f"aggregate(transform(reverse(split({digits}, '')), (d, i) -> if((i + {doubled}) % 2 = 1, cast(d as int) * 2 - "
            f"if(cast(d as int) > 4, 9, 0), cast(d as int))), 0, (a, b) -> a + b)")


def _digit_string(kind: str, key: str, digits: str) -> str:
    """SQL that permutes digit strings of one length, up to 36 digits long."""
    half, rest = f"cast(length({digits}) div 2 as int)", f"cast(length({digits}) - length({digits}) div 2 as int)"
    power = lambda n: f"cast(rpad('1', {n} + 1, '0') as bigint)"
    pair = _feistel(kind, key, f"'0' || left({digits}, {half})", f"substr({digits}, {half} + 1)", power(half), power(rest))
    return _let(pair, "p", f"if({half} = 0, '', lpad(p.l, {half}, '0')) || lpad(p.r, {rest}, '0')")


def _email(key: str) -> str:
    """SQL that permutes the letters and digits of the name before the @, each within its kind."""
    shift = "cast(conv(substr(h, 2 * (j % 32) + 1, 2), 16, 10) as int)"
    turned = (f"case when c rlike '[0-9]' then chr(48 + (ascii(c) - 48 + {shift}) % 10) "
              f"when c rlike '[a-z]' then chr(97 + (ascii(c) - 97 + {shift}) % 26) "
              f"when c rlike '[A-Z]' then chr(65 + (ascii(c) - 65 + {shift}) % 26) else c end")
    turn = lambda half, other: _let(f"sha2(concat_ws('|', '{key}', 'email', i, {other}), 256)", "h",
                                    f"array_join(transform(split({half}, ''), (c, j) -> {turned}), '')")
    name, half = "substring_index(m, '@', 1)", "cast(length(substring_index(m, '@', 1)) div 2 as int)"
    return (f"aggregate(sequence(1, {ROUNDS}), named_struct('l', left({name}, {half}), 'r', substr({name}, {half} + 1)), (s, i) -> "
            f"named_struct('l', if(i % 2 = 1, {turn('s.l', 's.r')}, s.l), 'r', if(i % 2 = 0, {turn('s.r', 's.l')}, s.r)), "
            f"s -> s.l || s.r || '@' || substring_index(m, '@', -1))")


def _ipv4(key: str) -> str:
    octet = lambda i: f"cast(split(m, '[.]')[{i}] as int)"
    pair = _feistel("ipv4", key, f"{octet(0)} * 256 + {octet(1)}", f"{octet(2)} * 256 + {octet(3)}", "65536", "65536")
    written = _let(pair, "p", "concat_ws('.', p.l div 256, p.l % 256, p.r div 256, p.r % 256)")
    return f"if(exists(split(m, '[.]'), o -> cast(o as int) > 255), m, {written})"


def _date(key: str) -> str:
    """Dates from 1900 to 2099: 73,049 days, which is 17 times 4,297. A date keeps its way of writing."""
    formats = "if(m like '____-%', array('yyyy-MM-dd'), if(m like '%/%', array('dd/MM/yyyy', 'MM/dd/yyyy'), array('dd.MM.yyyy')))"
    read = f"filter(transform({formats}, f -> named_struct('f', f, 'd', cast(try_to_timestamp(m, f) as date))), x -> x.d between date'1900-01-01' and date'2099-12-31')"
    days = "datediff(x.d, date'1900-01-01')"
    pair = _feistel("date", key, f"{days} div 4297", f"{days} % 4297", "17", "4297")
    written = _let(pair, "p", "date_format(date_add(date'1900-01-01', cast(p.l * 4297 + p.r as int)), x.f)")
    return f"coalesce(get(transform({read}, x -> {written}), 0), m)"


def _social(key: str) -> str:
    """Social security numbers: areas 001 to 899 without 666, groups from 01, serials from 0001."""
    part = lambda a, n: f"cast(substr(m, {a}, {n}) as int)"
    area = part(1, 3)
    pair = _feistel("social", key, f"{area} - if({area} > 666, 2, 1)", f"({part(5, 2)} - 1) * 9999 + {part(8, 4)} - 1", "898", "989901")
    written = _let(pair, "p", "concat_ws('-', lpad(p.l + if(p.l >= 665, 2, 1), 3, '0'), lpad(p.r div 9999 + 1, 2, '0'), lpad(p.r % 9999 + 1, 4, '0'))")
    return f"if({area} between 1 and 899 and {area} <> 666 and {part(5, 2)} > 0 and {part(8, 4)} > 0, {written}, m)"


def _phone(key: str) -> str:
    """North American numbers keep valid area and exchange codes; others keep their first two digits."""
    ten = "right(d, 10)"
    part = lambda a, n: f"cast(substr({ten}, {a}, {n}) as int)"
    pair = _feistel("phone", key, f"{part(1, 3)} - 200", f"({part(4, 3)} - 200) * 10000 + {part(7, 4)}", "800", "8000000")
    american = _let(pair, "p", "left(d, length(d) - 10) || (p.l + 200) || (p.r div 10000 + 200) || lpad(p.r % 10000, 4, '0')")
    other = f"left(d, 2) || {_let('substr(d, 3)', 'e', _digit_string('phone-abroad', key, 'e'))}"
    new = (f"case when (length(d) = 10 and m not like '+%' or length(d) = 11 and m rlike '^[+]?1') and {part(1, 3)} >= 200 "
           f"and {part(4, 3)} >= 200 then {american} when m like '+%' and length(d) between 8 and 15 then {other} else d end")
    return _let(_digits("m"), "d", _let(new, "n", _refill("m", "n")))


def _card(key: str) -> str:
    """Card numbers with a right check digit keep their first digit; the check digit is worked out anew.

    The card is the part of the match, from one gap to another, whose check digit is right; 16 digits go first.
    """
    body = _let("substr(d, 2, length(d) - 2)", "e", _digit_string("card", key, "e"))
    checked = _let(f"left(d, 1) || {body}", "b", f"b || ((10 - {_luhn_sum('b', 1)} % 10) % 10)")
    gaps = "filter(sequence(0, length(m) + 1), i -> i = 0 or i > length(m) or substr(m, i, 1) in (' ', '-'))"
    parts = _let(gaps, "g", "flatten(transform(g, a -> transform(filter(g, z -> z - a > 13), z -> "
                            f"named_struct('a', a, 'z', z, 'd', {_digits('substr(m, a + 1, z - a - 1)')}))))")
    cards = f"filter(p, c -> length(c.d) between 13 and 19 and {_luhn_sum('c.d', 0)} % 10 = 0)"
    first = _let(parts, "p", _let(cards, "q", "get(filter(q, c -> length(c.d) = 16) || q, 0)"))
    new = _let("c.d", "d", _let(checked, "n", _refill("substr(m, c.a + 1, c.z - c.a - 1)", "n")))
    return _let(first, "c", f"if(c is null, m, left(m, c.a) || {new} || substr(m, c.z))")


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_values``: every text with its personal values replaced, and how many were.

    Replaced are e-mail names, IPv4 addresses, dates from 1900 to 2099, social security numbers, phone numbers and
    payment card numbers. Values that fail their format's checks stay as they are. In countries whose phone
    numbers vary in length, a short number right after one written in short parts counts as part of it. A null text stays null with no
    values; repeated rows give equal results; other columns are ignored; an empty table gives an empty result.
    ``key`` decides the pseudonyms and must be kept secret; letters, digits and ``._-`` are allowed.
    """
    if not key or not all(c.isalnum() or c in "._-" for c in key):
        raise ValueError("the key must consist of letters, digits and ._-")
    whole = lambda pattern: f"m rlike r'^(?:{pattern})$'"
    pseudonym = (f"case when m like '%@%' then {_email(key)} when {whole(IPV4)} then {_ipv4(key)} when {whole(DATE)} then {_date(key)} "
                 f"when {whole(SOCIAL)} then {_social(key)} when {whole(CARD)} and m not like '+%' then {_card(key)} else {_phone(key)} end")
    found = docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"))
    changed = found.withColumn("new", F.expr(f"transform(found, m -> {pseudonym})"))
    between = F.split("text", CANDIDATE, -1)
    rejoined = F.array_join(F.zip_with(between, F.array_append("new", F.lit("")), lambda a, b: F.concat(a, b)), "")
    replaced = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda changed: changed))
    return changed.select("doc_id", F.when(F.size("found") > 0, rejoined).otherwise(F.col("text")).alias("text"),
                          F.when(F.col("text").isNull(), 0).otherwise(replaced).alias("n_values"))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` of a dataset folder with pseudonyms under the key in ``PSEUDONYM_KEY``, or a public one."""
    return pseudonymise(read_table(spark, data_dir, "documents"), os.environ.get("PSEUDONYM_KEY", "public"))
