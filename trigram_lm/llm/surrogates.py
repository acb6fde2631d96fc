"""Personal data in documents, replaced by keyed surrogates of the same kind and look.

E-mail addresses, phone, card, account and social-security numbers and IP addresses go
through keyed permutations of all values of their format. Different values therefore
never share a surrogate, and one value gets the same surrogate everywhere, also where it
is written with other separators or in capitals, without any table of values.

Names after a title get made-up names of the same length, script and pattern of vowels, with
an ending that matches the title's gender, also where the same document has them without a
title. They come from such permutations too, so a name's surrogate depends on the key and the
name alone, whatever else the corpus holds.

Everything here runs as DataFrame expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_table

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}"
IP = rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\w)"
PHONE = (
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]\d{2}(?!\d)){3,4}"
    r"|(?<!\w)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
    r"|(?<![\w.-])0\d(?:(?: \d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4})(?![\w.-]*\d)"
)
# The country codes of the international numbering plan: one, two or else three digits.
COUNTRY_CODE = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
NUMBER = (
    r"(?<!\w)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}|\d{3}-\d{2}-\d{4}"
    r"|[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
)
ENTITY = f"{EMAIL}|{IP}|{PHONE}|{NUMBER}"

# Titles by the gender they state; "n" states none.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Mme", "Madame", "Frau", "Sra", "Señora", "Doña", "Госпожа"],
    "m": ["Mr", "Monsieur", "Herr", "Sr", "Señor", "Don", "Господин"],
    "n": ["Mx", "Dr", "Doctor", "Doktor", "Docteur", "Doctora", "Dra", "Prof", "Professor", "Professeur", "Profesor", "Profesora", "Доктор", "Профессор"],
}
# Without the ending of "Weber's".
_WORD = r"\p{Lu}(?=['’-]?\p{L})\p{L}*+(?:['’-](?!s(?!\p{L}))\p{L}++)*+"
_FURTHER = rf"(?:(?:{'|'.join(TITLES['n'])})\.? )*+"
NAME = rf"(?<!\p{{L}})({'|'.join(sum(TITLES.values(), []))})(\.? {_FURTHER})({_WORD})(?: ({_WORD}))?"
# Or a capitalised word by itself, outside e-mail addresses.
MENTION = rf"{NAME}|(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}_])(?<!@[\w.-]{{0,253}}){_WORD}(?![\p{{L}}\p{{N}}._%+-]*+@)"
# Endings of made-up names by gender and script; surnames have no gender.
ENDINGS = {"latin": {"f": "na", "m": "ron", "n": "el", "": "ll"}, "cyrillic": {"f": "на", "m": "рон", "n": "ель", "": "лов"}}
# Vowels stay vowels in names, so that they can be spoken.
_SPOKEN = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "ъь", "ё"]

_ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"]
# Further Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic, Thai, Georgian, Vietnamese and Japanese letters and digits.
_BLOCKS = [
    (0x100, 0x24F), (0x370, 0x3FF), (0x400, 0x52F), (0x531, 0x587), (0x5D0, 0x5EA), (0x620, 0x6FF), (0x900, 0x97F), (0x980, 0x9FF),
    (0xB80, 0xBFF), (0xE00, 0xE7F), (0x10D0, 0x10FA), (0x1E00, 0x1EFF), (0x3041, 0x3096), (0x30A1, 0x30FA),
]
_ALPHABETS += ["".join(c for c in map(chr, range(a, b + 1)) if c.isalnum() and c.lower() == c) for a, b in _BLOCKS]
# Alphabets never overlap, or two words could meet.
_NAME_ALPHABETS = _SPOKEN + ["".join(c for c in a if c not in "".join(_SPOKEN)) for a in _ALPHABETS if a != "abcdefghijklmnopqrstuvwxyz"]
# Chinese characters and Korean syllables fill their ranges.
_RANGES = [(0x4E00, 0x9FFF), (0xAC00, 0xD7A3)]


def _draw(key: str, *parts: Column) -> Column:
    """A keyed pseudo-random integer below 2^52 for the given values."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 13), 16, 10).cast("long")


def _rounds(left: Column, right: Column, mix) -> Column:
    """Four Feistel rounds: each half in turn is shifted by an amount drawn from the other."""
    step = lambda s, i: F.struct(s["right"].alias("left"), mix(s["left"], s["right"], i).alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(4))), F.struct(left.alias("left"), right.alias("right")), step)


def permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits; different strings give different ones."""
    half = F.floor(F.length(digits) / 2).cast("int")

    def mix(own: Column, other: Column, i: Column) -> Column:
        size = F.length(own)
        value = F.coalesce(own.try_cast("long"), F.lit(0)) + _draw(key, i.cast("string"), other)
        return F.lpad(F.pmod(value, F.pow(F.lit(10), size).cast("long")).cast("string"), size, "0")

    done = _rounds(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, F.length(digits)), mix)
    return F.concat(done["left"], done["right"])


def permuted_word(word: Column, key: str, alphabets: list[str] = _ALPHABETS) -> Column:
    """``word`` with letters for letters and digits for digits; different words give different ones."""
    half = F.floor(F.length(word) / 2).cast("int")

    def mix(own: Column, other: Column, i: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), other), 256)

        def shift(c: Column, at: Column) -> Column:
            by = F.conv(F.substring(stream, F.pmod(at * 2, F.lit(62)) + 1, F.lit(3)), 16, 10).cast("int")
            new, code = c, F.ascii(c)
            for a, b in _RANGES:
                shifted = F.hex(F.pmod(code - a + by, F.lit(b - a + 1)) + a)
                new = F.when(code.between(a, b), F.decode(F.unhex(shifted), "UTF-16BE")).otherwise(new)
            for alphabet in reversed(alphabets):
                place = F.instr(F.lit(alphabet), c)
                new = F.when(place > 0, F.substring(F.lit(alphabet), F.pmod(place - 1 + by, F.lit(len(alphabet))) + 1, F.lit(1))).otherwise(new)
            return new

        return F.array_join(F.transform(F.filter(F.split(own, ""), lambda c: c != ""), shift), "")

    done = _rounds(F.substring(word, F.lit(1), half), F.substring(word, half + 1, F.length(word)), mix)
    return F.concat(done["left"], done["right"])


def _laid_out(value: Column, new: Column, gap: str = r"\D") -> Column:
    """``value`` with what doesn't match ``gap`` replaced in order by ``new``."""
    count = lambda n: F.length(F.regexp_replace(F.substring(value, F.lit(1), n), gap, ""))
    place = lambda c, i: F.when(c.rlike(gap), c).otherwise(F.substring(new, count(i + 1), F.lit(1)))
    return F.array_join(F.transform(F.filter(F.split(value, ""), lambda c: c != ""), place), "")


def surrogate(value: Column, key: str) -> Column:
    """The surrogate of a string that ``ENTITY`` matches."""
    lower = F.lower(value)
    at = F.instr(lower, "@")
    # A reserved ending, so that no surrogate is anybody's address.
    email = F.concat(
        permuted_word(F.substring(lower, F.lit(1), at - 1), f"{key}|user"), F.lit("@"),
        permuted_word(F.substring(lower, at + 1, F.length(lower)), f"{key}|host"), F.lit(".example"),
    )
    email = F.when(value == F.upper(value), F.upper(email)).otherwise(email)
    octets = F.transform(F.split(value, r"\."), lambda o: o.try_cast("long"))
    mixed = _rounds(
        octets[0] * 256 + octets[1], octets[2] * 256 + octets[3],
        lambda own, other, i: F.pmod(own + _draw(f"{key}|ip", i.cast("string"), other.cast("string")), F.lit(65536)),
    )
    ip = F.concat_ws(".", *[F.floor(x).cast("string") for h in ("left", "right") for x in (mixed[h] / 256, mixed[h] % 256)])
    digits = F.regexp_replace(value, r"\D", "")
    # A phone number keeps its country code, or the zero that stands for it within a country.
    prefix = F.when(value.startswith("+"), F.length(F.regexp_extract(value, COUNTRY_CODE, 1))).otherwise(value.startswith("0").cast("int"))
    kept = F.when(value.rlike(f"^(?:{PHONE})$"), prefix).otherwise(F.lit(0))
    number = F.concat(
        F.substring(digits, F.lit(1), kept), permuted_digits(F.substring(digits, kept + 1, F.length(digits)), f"{key}|number")
    )
    account = F.lower(F.regexp_replace(F.substring(value, F.lit(3), F.length(value)), " ", ""))
    account = F.concat(F.substring(value, F.lit(1), F.lit(2)), F.upper(permuted_word(account, f"{key}|account")))
    return (
        F.when(at > 0, email)
        .when(value.rlike(f"^{_OCTET}(\\.{_OCTET}){{3}}$"), ip)
        .when(value.rlike("^[A-Z]{2}"), _laid_out(value, account, " "))
        .otherwise(_laid_out(value, number))
    )


def _replaced(text: Column, pattern: str, values: Column) -> Column:
    """``text`` with the matches of ``pattern`` replaced by ``values``, one for each."""
    pieces = F.split(text, pattern, -1)
    return F.array_join(F.flatten(F.zip_with(pieces, values, lambda p, v: F.array(p, F.coalesce(v, F.lit(""))))), "")


def made_up_name(name: Column, gender: Column, key: str) -> Column:
    """The made-up name for a given name of gender f, m or n, or for a surname (gender '').

    No two names of a gender get the same one, and the endings keep the genders apart.
    """
    stem = permuted_word(F.lower(name), f"{key}|name", _NAME_ALPHABETS)
    endings = {script: F.create_map(*[F.lit(x) for pair in ends.items() for x in pair])[gender] for script, ends in ENDINGS.items()}
    ending = F.when(name.rlike(r"^\p{IsCyrillic}"), endings["cyrillic"]).otherwise(endings["latin"])
    return F.initcap(F.concat(stem, ending))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of places.

    The same ``key`` gives the same surrogates in every run and corpus; keep it secret, since it
    undoes them. Null texts stay null with no places. Repeated rows are treated alike. Other
    columns pass through unread; one named ``n_replaced`` makes way for the new one, and none
    may start with ``__``.
    """
    if not key:
        raise ValueError("surrogates need a key")
    rows = docs.withColumn("__key", F.xxhash64(*[F.col(c) for c in docs.columns if c in ("doc_id", "text")]))
    part = lambda i: F.regexp_extract_all("text", F.lit(NAME), F.lit(i))
    titled = rows.filter(F.col("text").rlike(NAME)).select("__key", F.explode(F.arrays_zip(*[part(i).alias(f"p{i}") for i in (1, 3, 4)])).alias("m"))
    titled = titled.select("__key", F.col("m.*")).toDF("__key", "title", "first", "second")
    both = F.col("second") != ""
    names = materialize(
        titled.select(
            "__key",
            F.explode(
                F.array(
                    F.struct(F.when(both, F.col("second")).otherwise(F.col("first")).alias("name"), F.lit("").alias("gender")),
                    F.struct(F.when(both, F.col("first")).alias("name"), _gender(F.col("title")).alias("gender")),
                )
            ).alias("n"),
        ).select("__key", "n.*").filter("name is not null").distinct(),
        "names",
    )
    by_text = names.withColumn("made_up", made_up_name(F.col("name"), F.col("gender"), key)).groupBy("__key").agg(
        F.map_from_entries(F.collect_set(F.struct(F.concat_ws(":", "gender", "name"), "made_up"))).alias("__names")
    )
    by_text = materialize(by_text.withColumnRenamed("__key", "__text"), "names-by-text")
    rows = rows.join(by_text, F.col("__key") == F.col("__text"), "left")

    named = lambda m: _named(m, F.col("__names"))
    matches = F.regexp_extract_all("text", F.lit(MENTION), F.lit(0))
    rows = rows.withColumn("__m", F.when(F.col("__names").isNotNull(), matches))
    rows = rows.withColumn("__t", F.when(F.size("__m") > 0, _replaced(F.col("text"), MENTION, F.transform("__m", named))).otherwise(F.col("text")))
    rows = rows.withColumn("__e", F.regexp_extract_all("__t", F.lit(ENTITY), F.lit(0)))
    new = F.when(F.size("__e") > 0, _replaced(F.col("__t"), ENTITY, F.transform("__e", lambda m: surrogate(m, key)))).otherwise(F.col("__t"))
    places = F.greatest(F.size(F.filter("__m", lambda m: named(m) != m)), F.lit(0)) + F.greatest(F.size("__e"), F.lit(0))
    rows = rows.withColumn("__new", new).withColumn("n_replaced", F.coalesce(places, F.lit(0)))
    return rows.select(*[F.col("__new").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"], "n_replaced")


def _gender(title: Column) -> Column:
    return F.when(title.isin(TITLES["f"]), "f").when(title.isin(TITLES["m"]), "m").otherwise("n")


def _named(match: Column, names: Column) -> Column:
    """A title and name, or a word by itself, with the words that are names replaced."""
    title, gap, first, second = (F.regexp_extract(match, NAME, i) for i in range(1, 5))
    known = lambda w, *kinds: F.coalesce(*[F.try_element_at(names, F.concat(F.lit(k) if isinstance(k, str) else k, F.lit(":"), w)) for k in kinds], w)
    # A title without a gender leaves it to the document's other mentions.
    given = F.when(_gender(title) == "n", known(first, "f", "m", "n")).otherwise(known(first, _gender(title)))
    titled = F.concat(title, gap, F.when(second == "", known(first, "")).otherwise(F.concat(given, F.lit(" "), known(second, ""))))
    return F.when(title == "", known(match, "", "f", "m", "n")).otherwise(titled)


def pseudonymize_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The ``documents`` table with personal data replaced.

    Without a ``key`` the run draws its own and forgets it, so nobody can undo its surrogates.
    """
    return pseudonymize(read_table(spark, data_dir, "documents"), key or secrets.token_hex(32))
