"""Replacing personal data by keyed surrogates, with DataFrame functions only.

E-mail addresses, phone and card numbers, IP addresses, credentials and titled
names are found by one pattern, and names also where they return without a title.  Each gets a made-up value of its own kind: as
many digits in the same grouping, an address for an address, a name of the
same gender and script for a name.  The value follows from a secret key and
the entity alone, so every mention of an entity gets the same one in every
document.  All entities of the corpus are checked against each other: where two
would share a surrogate, or a surrogate is somebody's real value, another is drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Titles before a name, by the gender that they tell.
MALE = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "г-н", "господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "г-жа", "госпожа")
NEUTRAL = ("Dr", "Prof")

_TITLES = rf"(?:{'|'.join(sorted(MALE + FEMALE + NEUTRAL, key=len, reverse=True))})\.? "
_TITLE = rf"(?<!\p{{L}})(?:{_TITLES})+"
_CREDENTIAL = r"(?<!\p{L})(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
# A word of a name, as Smith, McDonald or O'Brien, without the ending of Smith's; single letters are none.
_WORD = r"(?=\p{Lu}['’]?[\p{L}\p{M}])\p{Lu}[\p{L}\p{M}]*+(?:['’](?:\p{Lu}|(?!(?:ll|ve|re)(?!\p{L}))\p{Ll}{2})[\p{L}\p{M}]*+)*+"
_PARTICLE = r"(?:(?:van(?: de[rn]?)?|von(?: de[rnm])?|de(?: la| los| las)?|del|della|di|da|dos|du|bin|ibn|al|el) )?"
_PART = rf"(?!{_TITLES}){_PARTICLE}(?:(?:\p{{Lu}}\.)+|\p{{Lu}}(?![\p{{L}}\p{{M}}'’])|(?:\p{{Ll}}{{1,3}}['’]?)?{_WORD})"
_DATE = r"\d\d[./-]\d\d[./-](?:(?:19|20)\d\d(?!\d)|\d\d(?![./-]?\d))|\d\d \d\d (?:19|20)\d\d(?!\d)"
_START = r"(?<![\p{L}\p{N}._%+@-])"
PATTERN = "|".join((
    _CREDENTIAL + r"(?=[+/_.~-]*[A-Za-z0-9])[A-Za-z0-9+/_.~-]{8,}",  # a blank to fill in, as ________, is none
    _START + r"[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",  # IP address
    r"(?<![\d.,-])\d(?:[ -]?\d){12,18}(?![\d-])",  # card number
    r"(?<![\d.,+])\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\d)",
    # Phone numbers without +: 555 123 4567 with or without a leading 1, and national ones with a leading 0, which dates can have too.
    r"(?<![\d.,-])(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])",
    rf"(?<![\d.,+/:-])(?!{_DATE})\(?0{{1,2}}[1-9](?:(?:\) ?| ?[/-] ?|[ .])?\d){{7,11}}(?!\d)",
    r"(?<![\d.,-])\d{3}-\d{2}-\d{4}(?![\d-])",  # social security number
    _TITLE + _PART + f"(?:[ -]{_PART})*+",
))
#: Also finds every word that could be part of a name, for texts in which names are known.
WITH_WORDS = rf"{PATTERN}|{_WORD}(?![\p{{L}}\p{{N}}._%+-]*+@)"
#: What any entity holds; texts without it are not searched further.
HINT = rf"[0-9@]|[=:]\s{{0,3}}[\"']?[A-Za-z0-9+/_.~-]{{8}}|{_TITLE}"

KINDS = ["female", "male", "given", "surname"]  # of names, the most telling first
SAME_LENGTH = 5  # draws after which a surrogate gets longer than the real value

LATIN = [c + v for c in "bdfgklmnprstvz" for v in "aeio"]
CYRILLIC = [c + v for c in "бвгдзклмнпрстф" for v in "аеио"]
GREEK = [c + v for c in "βγδζθκλμνπρστφ" for v in "αειο"]
ARMENIAN = [c + v for c in "բգդզթլկմնպռստր" for v in "աեիո"]
#: Syllables of each script that has capital letters, and the last letters of a woman's, a man's and a family's name.
SCRIPTS = {"Latin": (LATIN, "na", "n", "r"), "Cyrillic": (CYRILLIC, "на", "н", "р"), "Greek": (GREEK, "να", "ν", "ρ"), "Armenian": (ARMENIAN, "նա", "ն", "ր")}


def mentions(text: str | Column) -> Column:
    """Every entity as it stands in the text, from left to right; empty for a null text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(HINT), F.regexp_extract_all(t, F.lit(PATTERN), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _starts_with(mention: Column, titles: tuple[str, ...]) -> Column:
    return mention.rlike(f"^(?:{'|'.join(titles)})[. ]")


def entities(mention: Column) -> Column:
    """What a mention refers to: structs of ``kind`` and ``core``, the form that all its mentions share.

    Digits alone identify a number and lower case an address.  The parts of a
    name count one by one, so a surname alone and with a first name agree.
    Initials and particles, as in J. van Dyke, are no parts.
    """
    def one(kind: str, core: Column) -> Column:
        return F.array(F.struct(F.lit(kind).alias("kind"), core.alias("core")))

    digits = F.regexp_replace(mention, r"\D", "")
    names = F.regexp_extract_all(F.regexp_replace(mention, f"^{_TITLE}", ""), F.lit(_WORD), F.lit(0))
    title = F.substring(mention, 1, 20)
    gender = F.when(_starts_with(title, MALE), "male").when(_starts_with(title, FEMALE), "female").otherwise("given")
    # The lambda must not look at all names, or long lists of names take quadratic time.
    before = F.transform(F.slice(names, F.lit(1), F.greatest(F.size(names) - 1, F.lit(0))), lambda n: F.struct(gender.alias("kind"), n.alias("core")))
    parts = F.concat(before, F.transform(F.slice(names, -1, 1), lambda n: F.struct(F.lit("surname").alias("kind"), n.alias("core"))))
    return F.when(mention.rlike("^" + _CREDENTIAL), one("credential", F.regexp_replace(mention, "^" + _CREDENTIAL, ""))) \
        .when(mention.contains("@"), one("email", F.lower(mention))) \
        .when(mention.rlike(r"^\d+(\.\d+){3}$"), one("ip", mention)) \
        .when(mention.rlike(r"^[\d(+]"), F.when(F.length(digits) > 12, one("card", digits)).otherwise(one("number", digits))) \
        .otherwise(parts)


def _in_shape(model: Column, digits: Column, letters: Column) -> Column:
    """Each digit and ASCII letter of ``model`` from the given streams; all else stays."""
    def swap(c: Column, i: Column) -> Column:
        at = F.pmod(i, F.lit(64)) + 1
        return F.when(c.rlike("[0-9]"), F.substr(digits, at, F.lit(1))).when(c.rlike("[a-z]"), F.substr(letters, at, F.lit(1))) \
            .when(c.rlike("[A-Z]"), F.upper(F.substr(letters, at, F.lit(1)))).otherwise(c)
    return F.array_join(F.transform(F.split(model, ""), swap), "")


def _with_check_digit(number: Column) -> Column:
    """The number with its last digit set so that the Luhn sum is right, as on payment cards."""
    body = F.reverse(F.substr(number, F.lit(1), F.length(number) - 1))
    doubled = F.transform(F.split(body, ""), lambda c, i: F.when(
        i % 2 == 0, F.floor(c.cast("int") / 5) + F.pmod(c.cast("int") * 2, F.lit(10))).otherwise(c.cast("long")).cast("long"))
    total = F.aggregate(doubled, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.concat(F.reverse(body), F.pmod(-total, F.lit(10)).cast("string"))


def surrogate(kind: Column, core: Column, key: str, attempt: Column) -> Column:
    """The made-up value for an entity; ``attempt`` above 0 gives others.

    Above ``SAME_LENGTH`` each attempt is a character longer than the one before,
    so a format with few values never runs out; an IP address becomes one of version 6.
    """
    longer = F.greatest(attempt - SAME_LENGTH, F.lit(0))
    noise = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, core, attempt.cast("string")), 256)
    digits = F.translate(noise, "abcdef", "183604")
    hex_letters, letters = F.translate(noise, "0123456789", "abcdefabce"), F.translate(noise, "0123456789", "ghklmnprst")
    number = F.concat(F.substr(core, F.lit(1), F.lit(1)), F.substr(digits, F.lit(1), F.length(core) - 1 + longer))
    octets = F.concat_ws(".", *[(F.pmod(F.conv(F.substring(noise, i, 4), 16, 10).cast("int"), F.lit(254)) + 1).cast("string")
                                for i in (1, 5, 9, 13)])
    address = F.when(longer > 0, F.concat_ws(":", F.lit("2001:db8"), *[F.substring(noise, i, 4) for i in range(1, 25, 4)])).otherwise(octets)

    def by_script(i: int) -> Column:
        value = F.lit(SCRIPTS["Latin"][i])
        for script in ("Cyrillic", "Greek", "Armenian"):
            value = F.when(core.rlike(rf"\p{{Is{script}}}"), F.lit(SCRIPTS[script][i])).otherwise(value)
        return value

    name = F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: F.element_at(
        by_script(0), F.pmod(F.conv(F.substr(noise, i * 3 + 1, F.lit(3)), 16, 10).cast("int"), F.lit(len(LATIN))) + 1)), ""))
    ending = F.when(kind == "female", by_script(1)).when(kind == "male", by_script(2)).when(kind == "surname", by_script(3)).otherwise("")
    return F.when(kind == "email", F.concat(_in_shape(F.substring_index(core, "@", 1), digits, letters), F.lit("@"),
                                            F.substr(letters, F.lit(40), longer + 10), F.lit(".example.org"))) \
        .when(kind == "credential", F.concat(_in_shape(core, digits, hex_letters), F.substr(F.reverse(hex_letters), F.lit(1), longer))) \
        .when(kind == "ip", address) \
        .when(kind == "card", _with_check_digit(number)).when(kind == "number", number).otherwise(F.concat(name, ending))


def _render(mention: Column, values: Column) -> Column:
    """The surrogate values written as the mention was: its grouping of digits, its title, what named the credential."""
    value = F.get(values, F.lit(0))
    between = F.split(F.regexp_replace(mention, f"^{_TITLE}", ""), _WORD, -1)
    name = F.concat(F.array_join(F.zip_with(F.slice(between, 1, F.size(values)), values, lambda a, b: F.concat(a, b)), ""), F.element_at(between, -1))
    # The i-th digit of the mention becomes the i-th digit of the value; digits that a longer value has left follow the last.
    grouped = F.aggregate(F.split(mention, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")), lambda s, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(s["out"], F.substr(value, s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))), lambda s: F.concat(s["out"], F.substr(value, s["next"])))
    return F.when(F.size(values) == 0, mention) \
        .when(mention.rlike("^" + _CREDENTIAL), F.concat(F.regexp_extract(mention, "^" + _CREDENTIAL, 0), value)) \
        .when(mention.contains("@") | mention.rlike(r"^\d+(\.\d+){3}$"), value).when(mention.rlike(r"^[\d(+]"), grouped) \
        .otherwise(F.concat(F.regexp_extract(mention, f"^{_TITLE}", 0), name))


def redrawn(found: DataFrame, key: str) -> DataFrame:
    """The entities whose first surrogate is not theirs alone: ``kind``, ``core`` and the ``value`` they get instead.

    ``found`` has each entity once.  Of the entities that drew a value the first in
    order keeps it; the others draw again, until all differ from each other and
    from every real value.
    """
    real = found.select("kind", F.col("core").alias("value"))
    waiting, settled, attempt = found, None, 0
    while attempt == 0 or not waiting.isEmpty():
        drawn = waiting.withColumn("value", surrogate(F.col("kind"), F.col("core"), key, F.lit(attempt)))
        taken = real if settled is None else real.unionByName(settled.select("kind", "value"))
        won = drawn.join(taken, ["kind", "value"], "left_anti").groupBy("kind", "value").agg(F.min("core").alias("core")) \
            .withColumn("attempt", F.lit(attempt)).checkpoint()
        waiting = waiting.join(won, ["kind", "core"], "left_anti").checkpoint()
        settled = won if settled is None else settled.unionByName(won)
        attempt += 1
    return settled.filter("attempt > 0").select("kind", "core", "value")


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with surrogates for all entities in ``text``, and nothing else changed.

    A name is known by its title: all capitalised words after it.  Each of them is then
    replaced wherever it stands in the same text, with or without a title.
    A name that is given with and without a gender, or alone and with a surname, keeps one surrogate in its text.
    ``count`` names a column to add with the number of replaced mentions.
    Null and empty texts stay as they are.
    """
    def own(name: str) -> str:
        """A name for a column of this function that ``docs`` does not have."""
        return name if name not in docs.columns else own(f"_{name}")

    names_col, mentions_col, other_col, text_col = map(own, ("_names", "_mentions", "_other", "_text"))
    found = docs.select(F.explode(mentions(text)).alias("m")).distinct() \
        .select(F.explode(entities(F.col("m"))).alias("e")).select("e.kind", "e.core").distinct().checkpoint()
    other = redrawn(found, key).checkpoint()
    titled = F.filter(mentions(text), lambda m: m.rlike(f"^{_TITLE}"))
    # One kind for each name of a text: names in order, of equal ones the most telling kind.
    ranked = F.array_sort(F.transform(F.flatten(F.transform(titled, entities)), lambda e: F.struct(
        e["core"].alias("core"), F.array_position(F.lit(KINDS), e["kind"]).alias("rank"), e["kind"].alias("kind"))))
    marked = docs.withColumn(names_col, F.when(F.col(text).rlike(_TITLE), ranked))
    first = F.filter(names_col, lambda n, i: (i == 0) | (F.get(names_col, i - 1)["core"] != n["core"]))
    marked = marked.withColumn(names_col, F.map_from_entries(F.transform(first, lambda n: F.struct(n["core"], n["kind"])))) \
        .withColumn(mentions_col, F.when(F.size(names_col) > 0, F.regexp_extract_all(text, F.lit(WITH_WORDS), F.lit(0))).otherwise(mentions(text)))
    if other.isEmpty():
        marked = marked.withColumn(other_col, F.lit(None).cast("map<string,string>"))
    else:  # texts that mention one of these carry their values
        held = docs.select(F.xxhash64(text).alias(text_col), F.explode(mentions(text)).alias("m")).distinct() \
            .select(text_col, F.explode(entities(F.col("m"))).alias("e")).select(text_col, "e.kind", "e.core").distinct()
        values = held.join(other, ["kind", "core"]).groupBy(text_col).agg(
            F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "core"), "value"))).alias(other_col)).checkpoint()
        marked = marked.withColumn(text_col, F.xxhash64(text)).join(values, text_col, "left").drop(text_col)

    def meant(mention: Column) -> Column:
        """The entities of a mention; a word alone is one only if the text has it in a name."""
        known = F.col(names_col)[mention]
        settled = F.transform(entities(mention), lambda e: F.struct(
            F.when(e["kind"].isin(KINDS), F.coalesce(F.col(names_col)[e["core"]], e["kind"])).otherwise(e["kind"]).alias("kind"), e["core"].alias("core")))
        return F.when(~mention.rlike(f"^{_WORD}$"), settled) \
            .when(known.isNotNull(), F.array(F.struct(known.alias("kind"), mention.alias("core")))) \
            .otherwise(F.array().cast("array<struct<kind:string,core:string>>"))

    def written(mention: Column) -> Column:
        return _render(mention, F.transform(meant(mention), lambda e: F.coalesce(
            F.col(other_col)[F.concat_ws(":", e["kind"], e["core"])], surrogate(e["kind"], e["core"], key, F.lit(0)))))

    between = F.when(F.size(names_col) > 0, F.split(text, WITH_WORDS, -1)).otherwise(F.split(text, PATTERN, -1))
    new = F.concat(F.array_join(F.zip_with(F.slice(between, 1, F.size(mentions_col)), F.transform(mentions_col, written), lambda a, b: F.concat(a, b)), ""),
                   F.element_at(between, -1))
    replaced = marked.withColumn(text, F.when(F.size(mentions_col) > 0, new).otherwise(F.col(text)))
    if count:
        replaced = replaced.withColumn(count, F.size(F.filter(mentions_col, lambda m: F.size(meant(m)) > 0)).cast("long"))
    return replaced.select(*docs.columns, *([count] if count else []))
