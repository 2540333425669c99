"""Replacing personal data in texts with consistent, made-up counterparts.

Each e-mail address, network address, card, phone and account number, secret
and titled name gets a surrogate of its kind, made from a hash of a secret key
and the value.  Names found with a title are also replaced where the same text
repeats them without one; names that never have a title are not detected.
Initials become N.  The same value has the same surrogate in every document, also where it is written differently (``+1 017 555`` and ``+1 (017) 555``, or ``Mr
Smith`` and ``Mr John Smith``), and surrogates keep the layout of numbers,
valid card check digits, and the script and gender of names.

Surrogates are checked against each other and against all values found: of
those that clash, one keeps its surrogate and the others are hashed anew until
none clash.  Everything runs as SQL expressions, joins and sums by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imageframe.session import fresh_dir

MALE = ("Mr", "Sir", "Herr", "Herrn", "Señor", "Sr", "Monsieur", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Lady", "Frau", "Señora", "Señorita", "Sra", "Madame", "Mme", "Mlle", "Госпожа")
EITHER = ("Mx", "Dr", "Doctor", "Prof", "Professor", "Doctora", "Docteur", "Доктор", "Профессор")
TITLE = rf"(?:{'|'.join(MALE + FEMALE + EITHER)})\.?"
NAME = r"\p{Lu}[\p{L}'-]+"
INITIALS = r"(?:\p{Lu}\.)+"
#: Small words between given names and surname.
PARTICLE = "(?:von|vom|van|zu|zur|de|der|den|des|del|della|di|da|do|dos|das|du|la|las|le|los|el|al|bin|ibn|ben|ter|ten|af|av)"
#: Up to two given names or initials, particles, and a name.
FULL_NAME = rf"(?:(?:{NAME}|{INITIALS})\h{{1,2}}){{0,2}}(?:{PARTICLE}\h{{1,2}}){{0,3}}{NAME}"
#: A full name falls into these: names, initials, and what stands between them.
NAME_PARTS = rf"{NAME}|{INITIALS}|[^\p{{Lu}}]+"
#: Country codes of one and two digits; all others have three.
COUNTRY = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
HEX = "[0-9A-Fa-f]{1,4}"

#: Kind -> pattern, tried in this order where several start at the same place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<=(?i:token|secret|password|passwd|key)[\"']? ?[=:] ?[\"']?)[A-Za-z0-9_/+\-]{12,}|\b[0-9a-f]{32,}\b",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ipv6": rf"(?<![\w:])(?:(?:{HEX}:){{7}}{HEX}|(?=[A-Fa-f:]*\d){HEX}(?::{HEX}){{0,6}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?!:?\w)",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": r"(?<![\d\p{L}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}(?![\d\p{L}-])"
    # In pairs of digits, and without any gaps.
    r"|(?<![\d\p{L}])(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?\d{1,2}(?:[ .-]\d{2}){3,4}|0\d(?:[ .-]\d{2}){4}|\+\d{8,15}|0[1-9]\d{8,9})(?![\d\p{L}-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "person": rf"\b(?:{TITLE}\s{{1,3}})++{FULL_NAME}",
}
ANY = "|".join(PATTERNS.values())
#: Whatever matches ANY also matches this, which is much quicker to rule out.
HINT = rf"[0-9@=:]|{TITLE}\s"
#: The titles before a name.
TITLES = rf"^(?:{TITLE}\s{{1,3}})*"
NUMBERS = ("iban", "card", "phone", "ssn")
PIECES = "array<struct<place:int,kind:string,value:string,surface:string>>"


def _kind(found: Column) -> Column:
    """The kind of a string that matched ANY."""
    kind = F.when(found.contains("@"), "email").when(found.rlike(rf"^{TITLE}\s"), "person")
    for name in ("iban", "ip", "ipv6", "ssn", "phone", "card"):
        # A string on its own has no neighbours, so its pattern must cover it all.
        kind = kind.when(found.rlike(f"^(?:{PATTERNS[name]})$"), name)
    return kind.otherwise("secret")


def _names(text: Column) -> Column:
    """The names that follow titles in a text: all of them, and the given names of women and of men."""
    people = F.regexp_extract_all(text, F.lit(PATTERNS["person"]), F.lit(0))
    untitled = lambda person: F.regexp_extract_all(F.regexp_replace(person, TITLES, ""), F.lit(NAME), F.lit(0))
    given = lambda titles: F.flatten(F.transform(
        F.filter(people, lambda p: p.rlike(rf"^(?:{TITLE}\s{{1,3}})*?(?:{'|'.join(titles)})\.?\s")),
        lambda p: F.slice(untitled(p), 1, F.size(untitled(p)) - 1),
    ))
    return F.struct(
        F.array_distinct(F.flatten(F.transform(people, untitled))).alias("all"),
        given(FEMALE).alias("female"),
        F.array_union(given(MALE), given(EITHER)).alias("male"),
    )


def _pieces(text: Column, names: Column) -> Column:
    """The text cut into what is kept (kind null) and what is replaced, in order.

    ``names`` are the text's own, which are also replaced where they stand without a title.
    """
    repeated = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}_])(?:"), F.array_join(names["all"], "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    pattern = F.when(F.size(names["all"]) > 0, repeated).otherwise(ANY)

    def replaced(found: Column, i: Column) -> Column:
        untitled = F.array_contains(names["all"], found)
        kind = F.when(untitled, "person").otherwise(_kind(found))
        title = F.when(untitled, "").otherwise(F.regexp_extract(found, TITLES, 0))
        parts = F.regexp_extract_all(F.substring(found, F.length(title) + 1, F.length(found)), F.lit(NAME_PARTS), F.lit(0))
        several = F.size(F.filter(parts, lambda part: part.rlike(f"^{NAME}$"))) > 1

        def piece(j, kind, surface):
            value = F.when(kind.isin(*NUMBERS), F.upper(F.regexp_replace(surface, r"[^A-Za-z0-9]", "")))
            value = value.when(kind == "secret", surface).otherwise(F.lower(surface))
            return F.struct((i * 16 + j).cast("int").alias("place"), kind.alias("kind"), value.alias("value"), surface.alias("surface"))

        text_piece = lambda j, s: F.struct((i * 16 + j).cast("int").alias("place"), F.lit(None).cast("string").alias("kind"),
                                           F.lit(None).cast("string").alias("value"), s.alias("surface"))

        def name_piece(part, j):
            # A given name has one gender in a text, whatever title it has.
            gender = F.when(F.array_contains(names["female"], part), "given_female").otherwise("given_male")
            is_given = untitled & (F.array_contains(names["female"], part) | F.array_contains(names["male"], part))
            is_given = is_given | (several & (j < F.size(parts) - 1))
            hidden = F.when(part.rlike(f"^{INITIALS}$"), F.regexp_replace(part, r"\p{Lu}", "N")).otherwise(part)
            named = piece(j + 2, F.when(is_given, gender).otherwise("surname"), part)
            return F.when(part.rlike(f"^{NAME}$"), named).otherwise(text_piece(j + 2, hidden))

        person = F.concat(F.array(text_piece(1, title)), F.transform(parts, name_piece))
        # A phone number's country code stays.
        code = F.when(kind == "phone", F.regexp_extract(found, rf"^(?:\+(?:\d{{1,3}}(?=[ .(-])|{COUNTRY}|\d{{3}})[ .-]?(?:\(0\) ?)?)?", 0)).otherwise("")
        number = F.substring(found, F.length(code) + 1, F.length(found))
        return F.when(kind == "person", person).otherwise(F.array(text_piece(1, code), piece(2, kind, number)))

    nothing = F.lit(None).cast("string")
    kept = F.transform(
        F.split(text, pattern, -1),
        lambda gap, i: F.struct((i * 16).cast("int").alias("place"), nothing.alias("kind"), nothing.alias("value"), gap.alias("surface")),
    )
    return F.concat(kept, F.flatten(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), replaced)))


def _surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """A made-up value of the same kind, from a hash of key, value and attempt."""
    # 128 hex digits; a value's character at place i is drawn from two of them.
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, attempt.cast("string")), 512)
    number = lambda i: F.conv(F.substring(digest, (i % 63) * 2 + 1, F.lit(3)), 16, 10).cast("int")
    pick = lambda letters, i: F.substring(F.lit(letters), number(i) % len(letters) + 1, F.lit(1))
    characters = F.split(value, "")

    def redrawn(lower: str, upper: str) -> Column:
        draw = lambda c, i: (
            F.when(c.rlike("[0-9]"), pick("0123456789", i))
            .when(c.rlike(r"\p{Lu}"), pick(upper, i))
            .when(c.rlike(r"\p{L}"), pick(lower, i))
            .otherwise(c)
        )
        return F.array_join(F.transform(characters, draw), "")

    letters = "abcdefghijklmnopqrstuvwxyz"
    # Where a layout has hardly any values left, later attempts add digits.
    more = F.transform(F.sequence(F.lit(0), F.greatest(attempt - 8, F.lit(0))), lambda i: F.when(i > 0, pick("0123456789", i + 50)).otherwise(""))
    plain = F.concat(redrawn(letters, letters.upper()), F.array_join(more, ""))

    def luhn(digits: Column) -> Column:
        doubled = lambda c, i: F.when(i % 2 == 1, F.expr("0") + F.floor(c.cast("int") * 2 / 10) + c.cast("int") * 2 % 10).otherwise(c.cast("int"))
        parts = F.transform(F.reverse(F.split(digits, "")), lambda c, i: doubled(c, i).cast("int"))
        return F.aggregate(parts, F.lit(0), lambda total, x: total + x) % 10

    body = F.substring(plain, F.lit(1), F.length(value) - 1)
    check = ((10 - luhn(F.concat(body, F.lit("0")))) % 10).cast("string")
    card = F.when(luhn(value) == 0, F.concat(body, check)).otherwise(plain)

    def name(consonants: str, vowels: str, male: str, female: str, surname: str) -> Column:
        """Syllables and an ending; one syllable more for each attempt, so that there are always names left."""
        draw = lambda i: F.concat(pick(consonants, 2 * i), pick(vowels, 2 * i + 1))
        ending = F.when(kind == "surname", surname).when(kind == "given_female", female).otherwise(male)
        size = F.when(kind == "surname", 4).otherwise(3) + attempt
        return F.concat(F.array_join(F.transform(F.sequence(F.lit(1), size), draw), ""), ending)

    names = F.when(value.rlike(r"\p{IsCyrillic}"), name("бвгдклмнпрст", "аеиоу", "н", "на", "в"))
    names = names.when(value.rlike(r"\p{IsGreek}"), name("βγδζκλμνπρστ", "αειου", "ν", "να", "ς"))
    names = names.when(value.rlike(r"\p{IsArmenian}"), name("բգդզկլմնպրստ", "աեիոու", "ն", "նա", "յան"))
    names = names.otherwise(name("bdfgklmnprstv", "aeiou", "n", "na", "s"))

    octet = lambda i: (number(F.lit(i)) % 254 + 1).cast("string")
    host = F.concat(*(pick(letters, F.lit(40 + i)) for i in range(8)), F.lit(".example.com"))
    return (
        F.when(kind == "email", F.concat(F.substring_index(plain, "@", 1), F.lit("@"), host))
        .when(kind == "ip", F.concat_ws(".", *(octet(3 * i) for i in range(4))))
        .when(kind == "ipv6", F.concat(F.lit("2001:db8"), *(x for i in range(6) for x in (F.lit(":"), *(pick("123456789abcdef", F.lit(4 * i + j)) for j in range(4))))))
        .when(kind == "card", card)
        .when(kind == "iban", F.concat(F.substring(value, 1, 2), F.substring(plain, F.lit(3), F.length(value))))
        .when(kind.isin("given_male", "given_female", "surname"), names)
        .when((kind == "secret") & value.rlike("^[0-9a-f]+$"), redrawn("abcdef", "ABCDEF"))
        .otherwise(plain)
    )


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` for the distinct values, no two of a kind alike.

    No surrogate equals any of the values either.
    """
    spark = values.sparkSession
    kind, value = F.col("kind"), F.col("value")

    def written(table: DataFrame) -> DataFrame:
        table.write.parquet(folder := fresh_dir(spark, "surrogates"))
        return spark.read.schema(table.schema).parquet(folder)

    attempt = F.col("attempt")
    table = written(values.distinct().withColumn("attempt", F.lit(0)).withColumn("surrogate", _surrogate(kind, value, key, attempt)))
    while True:
        # The values themselves take part, under attempt -1, and are never moved.
        taken = table.select("kind", value.alias("surrogate"), F.lit("").alias("value"))
        claims = table.select("kind", "surrogate", "value").unionByName(taken)
        winners = claims.groupBy("kind", "surrogate").agg(F.min("value").alias("winner"), F.count("*").alias("n")).filter("n > 1")
        clashing = table.join(winners, ["kind", "surrogate"]).filter(F.col("winner") != value).select("kind", "value", "attempt")
        clashing = clashing.distinct()
        if clashing.isEmpty():
            return table.select("kind", "value", "surrogate")
        moved = clashing.withColumn("attempt", attempt + 1).withColumn("surrogate", _surrogate(kind, value, key, attempt))
        stay = table.join(clashing.select("kind", "value"), ["kind", "value"], "left_anti")
        table = written(stay.unionByName(moved.select(stay.columns)))


def _as_written(surface: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the layout of the text it replaces."""
    gaps = F.split(surface, "[A-Za-z0-9]", -1)
    laid_out = F.array_join(F.zip_with(gaps, F.split(surrogate, ""), lambda gap, c: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(c, F.lit("")))), "")
    names = F.when(surface == F.upper(surface), F.upper(surrogate)).otherwise(F.initcap(surrogate))
    return F.when(kind.isin(*NUMBERS), laid_out).when(kind.isin("given_male", "given_female", "surname"), names).otherwise(surrogate)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs``, all columns kept, with personal data in ``text`` replaced.

    The column ``n_replaced`` counts the replacements.  Texts without personal
    data, and null texts, are unchanged.  The same ``key`` gives the same
    surrogates in a later run, save where they clash with other values.
    """
    spark = docs.sparkSession
    text = F.col("text")
    suspect = F.coalesce(text.rlike(HINT) & text.rlike(ANY), F.lit(False))
    found = docs.filter(suspect).select(F.struct(*docs.columns).alias("row"), _names(text).alias("names"))
    found = found.select(
        F.monotonically_increasing_id().alias("row_id"), "row", _pieces(F.col("row.text"), F.col("names")).alias("pieces")
    )
    folder = fresh_dir(spark, "personal-data")
    found.write.parquet(folder)
    # Numbering happened above: from here on the ids are read, not made again.
    found = spark.read.schema(found.schema).parquet(folder)
    pieces = found.select("row_id", F.explode("pieces").alias("piece")).select("row_id", "piece.*")
    private = pieces.filter("kind is not null")
    surrogates = assign_surrogates(private.select("kind", "value"), key)
    new = private.join(surrogates, ["kind", "value"]).select(
        "row_id", "place", _as_written(F.col("surface"), F.col("kind"), F.col("surrogate")).alias("surface"), F.lit(1).alias("replaced")
    )
    kept = pieces.filter("kind is null").select("row_id", "place", "surface", F.lit(0).alias("replaced"))
    texts = new.unionByName(kept).groupBy("row_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "surface"))).alias("parts"), F.sum("replaced").alias("n_replaced")
    )
    changed = found.select("row_id", "row").join(texts, "row_id").select(
        *(
            F.array_join("parts.surface", "").alias(c) if c == "text" else F.col(f"row.{c}").alias(c)
            for c in docs.columns
        ),
        "n_replaced",
    )
    return docs.filter(~suspect).withColumn("n_replaced", F.lit(0).cast("bigint")).unionByName(changed)
