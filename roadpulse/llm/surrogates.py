"""Personal data and secrets in texts, replaced by surrogates of the same kind.

An entity's surrogate is drawn with a secret key from the entity itself, so it
is the same wherever the entity occurs. It keeps the entity's format: digits
stay digits, letters stay letters of the same case, separators stay; names
keep their gender and script. Surrogates of all entities are compared with each
other and with the real entities; where two meet, one is drawn again.

Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import free_name, saved

#: Given names by gender and script, and family names by script. They are both
#: recognised in texts and drawn as surrogates.
NAMES = {
    ("female", "latin"): "Anna Barbara Carla Diana Elena Emma Eva Helena Ingrid Isabel Julia Karin Laura Lucia Maria Marta Monika Nora Olivia Paula Sarah Silvia Sofia Teresa",
    ("male", "latin"): "Adam Bruno Carlos Daniel David Erik Felix Hugo Ivan James Jan John Jorge Karl Lucas Marco Martin Michael Oscar Pablo Peter Robert Thomas Victor",
    ("family", "latin"): "Adler Becker Bennett Blanc Castro Cooper Costa Dubois Fischer Fontaine Garcia Hansen Keller Lambert Lopez Martin Moreau Navarro Novak Parker Rossi Schmidt Smith Turner Vega Walker Weber Wilson",
    ("female", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Наталья Ольга София Татьяна",
    ("male", "cyrillic"): "Алексей Андрей Борис Дмитрий Иван Михаил Николай Олег Павел Сергей",
    ("family", "cyrillic"): "Бондаренко Гриценко Коваленко Кравченко Лысенко Марченко Мороз Савченко Ткаченко Шевченко",
}
#: Forms of address that announce a name, by the gender they tell.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа",
    "male": "Mr Herr Monsieur Señor Sr Господин",
}

_ALL_TITLES = "|".join(" ".join(TITLES.values()).split())
_GIVEN = "|".join(" ".join(v for (kind, _), v in NAMES.items() if kind != "family").split())
_WORD = r"\p{Lu}[\p{L}'’-]*\p{Ll}"
#: Words right before a person's full name.
_BEFORE = "[Nn]ame is|Name:|[Nn]amed|I am|I'm|Dear|Hello|Contact|contact|Author:|[Ss]igned by|[Ww]ritten by|[Rr]egards,|Sincerely,"
#: What follows a person's full name: an age, or the person's own mail address.
_AFTER = r", (?:aged )?\d\d,| [<(]?[\p{L}\p{N}._%+-]{1,64}@"

_LABEL = r"\b(?i:password|passwd|pwd|secret|token|api_?key)\s?[=:]\s?[\"']?"
_LOCAL = r"[\p{L}\p{N}._%+-]"

#: Up to this length texts are permuted within their format.
_SHORT = 24

#: Numbers grouped by thousands, such as 25 000 000 or 12.345.678.
_GROUPED = r"[1-9]\d?(?:(?: \d{3}){2,}|(?:\.\d{3}){2,})(?![\p{L}\p{N}])|[1-9]\d{0,2}(?:[ .]000)+(?![\p{L}\p{N}])"

#: Patterns by kind; at one place the first that matches counts. Each can only
#: start at the edge of a word or number, which keeps the search linear.
PATTERNS = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++@[\p{{L}}\p{{N}}-]+(?:\.[\p{{L}}\p{{N}}-]+)+",
    "secret": rf"{_LABEL}[^\s\"'=:]{{6,}}|\bAKIA[0-9A-Z]{{16}}\b|\b(?:ghp|gho|sk|pk|xox[bp])[_-][0-9A-Za-z_-]{{16,}}"
    r"|\b(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{16,}+\b|\b(?=[0-9]*[A-F])(?=[A-F]*[0-9])[0-9A-F]{16,}+\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-]*\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "phone": rf"(?<![\p{{L}}\p{{N}}])(?<!\d[ .])(?!{_GROUPED})" r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?![\p{L}\p{N}])|\+\d{8,15}\b",
    "name": rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:(?:{_ALL_TITLES})\b\.? {_WORD}(?: {_WORD})?|(?:{_GIVEN}) {_WORD}"
    rf"|(?<=\b(?:{_BEFORE})\s){_WORD} {_WORD}|{_WORD} {_WORD}(?={_AFTER}))",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def has_entity(text: Column) -> Column:
    """True for texts with an entity; those without digits and signs are only searched for names."""
    return F.coalesce((text.rlike("[0-9@=:]") & text.rlike(ANY)) | text.rlike(PATTERNS["name"]), F.lit(False))


def kind_of(entity: Column) -> Column:
    """The kind of a string that one of the patterns found."""
    plain = {
        "email": entity.contains("@"),
        "ip": entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"),
        "ssn": entity.rlike(r"^\d{3}-\d{2}-\d{4}$"),
        "card": entity.rlike(r"^\d{4}([ -]?\d{4}){2}[ -]?\d{1,7}$"),
        "phone": entity.rlike(r"^[+(\d][\d ().-]+$"),
        "name": entity.rlike(rf"^(?:(?:{_ALL_TITLES})\b\.? {_WORD}(?: {_WORD})?|{_WORD} {_WORD})$"),
    }
    return F.coalesce(*[F.when(test, F.lit(kind)) for kind, test in plain.items()], F.lit("secret"))


def _digest(key: str, *parts: Column) -> Column:
    """128 keyed hexadecimal digits for the given values."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 512)
    return F.sha2(F.concat(F.lit(key), inner), 512)


def _number(digest: Column, at: Column | int, most: int) -> Column:
    """A number from 0 to ``most - 1`` from seven digits of ``digest``."""
    at = F.lit(at) if isinstance(at, int) else at
    return (F.conv(F.substring(digest, at % 120 + 1, F.lit(7)), 16, 10).cast("long") % most).cast("int")


def _same_shape(entity: Column, digest: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """``entity`` with every digit and Latin letter drawn anew, all else kept."""

    def drawn(char: Column, at: Column) -> Column:
        pick = lambda signs: F.substring(F.lit(signs), _number(digest, at * 3, len(signs)) + 1, F.lit(1))
        return (
            F.when(char.rlike("[1-9]"), pick("123456789")).when(char == "0", pick("0123456789"))
            .when(char.rlike("[a-z]"), pick(letters)).when(char.rlike("[A-Z]"), pick(letters.upper()))
            .when(char.rlike(r"\p{L}"), pick(letters)).otherwise(char)
        )

    return F.array_join(F.transform(F.split(entity, ""), drawn), "")


def _permuted(text: Column, key: str, *seed: Column) -> Column:
    """``text`` with every digit and Latin letter shifted within its kind.

    Each shift depends on the signs before it, then on those after it. For one
    seed this permutes the texts of a format: different texts never meet.
    """

    def shifted(done: Column, char: Column) -> Column:
        by = F.conv(F.substring(_digest(key, *seed, done), 1, 7), 16, 10).cast("int")
        turned = lambda first, size: F.char(F.lit(ord(first)) + (F.ascii(char) - ord(first) + by) % size)
        new = F.when(char.rlike("[0-9]"), turned("0", 10)).when(char.rlike("[a-z]"), turned("a", 26)).when(char.rlike("[A-Z]"), turned("A", 26))
        return F.concat(done, new.when(char.rlike(r"\p{L}"), F.char(F.lit(97) + by % 26)).otherwise(char))

    for _ in range(2):
        text = F.reverse(F.aggregate(F.split(text, ""), F.lit(""), shifted))
    return text


def _redrawn(text: Column, digest: Column, key: str, *seed: Column) -> Column:
    """``text`` in the same format: permuted if it is short, else drawn, since long formats have room enough."""
    return F.when(F.length(text) <= _SHORT, _permuted(text, key, *seed)).otherwise(_same_shape(text, digest))


def _email(entity: Column, digest: Column, key: str, attempt: Column) -> Column:
    """Another local part at another host; the same host always becomes the same one.

    From the third attempt on the local part grows, so full hosts find room too.
    """
    host = F.lower(F.substring_index(entity, "@", -1))
    name = F.regexp_extract(host, r"^(.*?)((?:\.example)?\.[^.]+)$", 1)
    end = F.regexp_extract(host, r"^(.*?)((?:\.example)?\.[^.]+)$", 2)
    local = _redrawn(F.substring_index(entity, "@", 1), digest, key, host, attempt.cast("string"))
    more = F.when(attempt > 1, _same_shape(F.lit("a" * 8), digest)).otherwise("")
    return F.concat(local, more, F.lit("@"), _same_shape(name, _digest(key, F.lit("host"), host)), end)


def _ip(digest: Column) -> Column:
    return F.concat_ws(".", *[(_number(digest, 8 * i, 254) + 1).cast("string") for i in range(4)])


def _luhn(digits: Column) -> Column:
    """The sum that payment card numbers keep divisible by ten."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def _card(entity: Column, digest: Column, key: str, attempt: Column) -> Column:
    """Another number with the same first digit; valid if the original is."""
    first = F.substring(entity, 1, 1)
    drawn = F.concat(first, _permuted(F.substring(entity, F.lit(2), F.length(entity) - 2), key, first, attempt.cast("string")))
    plain = lambda c: F.regexp_replace(c, "[ -]", "")
    check = (F.lit(10) - _luhn(F.concat(plain(drawn), F.lit("0"))) % 10) % 10
    last = F.when(_luhn(plain(entity)) % 10 == 0, check).otherwise((check + 1 + _number(digest, 99, 9)) % 10)
    return F.concat(drawn, last.cast("string"))


def _phone(entity: Column, key: str, attempt: Column) -> Column:
    """Another number behind the same country code."""
    code = F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .(-])", 0)
    return F.concat(code, _permuted(F.substring(entity, F.length(code) + 1, F.length(entity)), key, code, attempt.cast("string")))


def _person(entity: Column, key: str, attempt: Column) -> Column:
    """Another name of the same gender and script, behind the same form of address.

    Given and family names are replaced one by one, so ``Mr Smith`` and
    ``John Smith`` still share theirs.
    """
    title = F.regexp_extract(entity, rf"^(?:{_ALL_TITLES})\b\.? ", 0)
    words = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), " ")
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    listed = lambda kind: [F.array(*map(F.lit, NAMES[kind, s].split())) for s in ("latin", "cyrillic")]
    told = lambda gender: F.regexp_extract(title, rf"^(?:{'|'.join(TITLES[gender].split())})\b", 0) != ""
    women = reduce(F.array_union, listed("female"))
    gender = F.when(told("female"), "female").when(told("male"), "male").when(F.array_contains(women, words[0]), "female").otherwise("male")

    def drawn(word: Column, kind: Column) -> Column:
        pools = [(kind == k) & (script == s) for k, s in NAMES]
        pick = lambda names: F.element_at(F.array(*map(F.lit, names)), _number(_digest(key, kind, word, attempt.cast("string")), 0, len(names)) + 1)
        return F.coalesce(*[F.when(test, pick(names.split())) for test, names in zip(pools, NAMES.values())])

    family = drawn(F.element_at(words, -1), F.lit("family"))
    given = drawn(words[0], gender)
    # A name drawn again gets a second family name, since the lists are short.
    more = F.when(attempt > 0, F.concat(F.lit("-"), drawn(F.concat(words[0], F.lit("+")), F.lit("family")))).otherwise("")
    more = F.concat(more, F.when(attempt > 1, F.concat(F.lit("-"), _same_shape(F.lit("Aaaaaa"), _digest(key, entity, attempt.cast("string"))))).otherwise(""))
    return F.concat(title, F.when(F.size(words) > 1, F.concat(given, F.lit(" "))).otherwise(""), family, more)


def surrogate(entity: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The ``attempt``-th surrogate of an entity under ``key``."""
    label = F.regexp_extract(entity, f"^(?:{_LABEL}|AKIA)", 0)  # a secret keeps what announces it
    value = F.substring(entity, F.length(label) + 1, F.length(entity))
    digest = _digest(key, kind, F.when(kind == "secret", value).otherwise(entity), attempt.cast("string"))
    secret = F.concat(label, F.when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), _same_shape(value, digest, "abcdef")).otherwise(_redrawn(value, digest, key, kind, attempt.cast("string"))))
    return (
        F.when(kind == "email", _email(entity, digest, key, attempt)).when(kind == "ip", _ip(digest)).when(kind == "card", _card(entity, digest, key, attempt))
        .when(kind == "phone", _phone(entity, key, attempt)).when(kind == "ssn", _permuted(entity, key, kind, attempt.cast("string")))
        .when(kind == "name", _person(entity, key, attempt)).otherwise(secret)
    )


def distinct_surrogates(entities: DataFrame, key: str, attempts: int = 50) -> DataFrame:
    """``entity``, ``kind`` and ``surrogate`` of each distinct ``entity``; no two share a surrogate.

    A surrogate that another entity also drew, or that is itself a real
    entity, is drawn again for all but the least of those who share it.
    Entities that still collide after ``attempts`` rounds raise an error.
    """
    real = saved(entities.select("entity").distinct().withColumn("kind", kind_of(F.col("entity"))), "entities")
    done, open_ = None, real.withColumn("attempt", F.lit(0))
    for _ in range(attempts):
        drawn = saved(open_.withColumn("surrogate", surrogate(F.col("entity"), F.col("kind"), F.col("attempt"), key)), "surrogates")
        first = drawn.groupBy("surrogate").agg(F.min("entity").alias("entity")).join(real.select(F.col("entity").alias("surrogate")), "surrogate", "left_anti")
        if done is not None:
            first = first.join(done.select("surrogate"), "surrogate", "left_anti")
        settled = saved(drawn.join(first, ["entity", "surrogate"], "left_semi").select("entity", "kind", "surrogate"), "surrogates")
        done = settled if done is None else done.unionAll(settled)
        open_ = drawn.join(settled.select("entity"), "entity", "left_anti").select("entity", "kind", (F.col("attempt") + 1).alias("attempt"))
        if not open_.take(1):
            return done
    raise ValueError("no distinct surrogates found for some entities; a larger format space is needed")


def replaced(df: DataFrame, key: str, text: str = "text", into: str = "replaced") -> tuple[DataFrame, str]:
    """``df`` with the entities in ``text`` replaced, and the name of a new column.

    That column counts the replacements of each kind as a map. Rows keep their
    other columns; rows without entities, null and empty texts stay as they
    are, with an empty map. Repeated rows are replaced alike.
    """
    name, row = free_name(df, into), free_name(df, "row")
    value, pattern = F.col(text), F.lit(ANY)
    entities = F.regexp_extract_all(value, pattern, F.lit(0))
    none = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<int>"))
    has = has_entity(value)
    rest = df.where(~has).withColumn(name, none)

    found = saved(
        df.where(has).select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("own"), entities.alias("entities"), F.split(value, ANY, -1).alias("between"))
        .withColumn(row, F.monotonically_increasing_id()),
        "personal_data",
    )
    each = found.select(row, F.posexplode("entities").alias("at", "entity"))
    drawn = each.join(distinct_surrogates(each, key), "entity")
    parts = drawn.groupBy(row).agg(F.sort_array(F.collect_list(F.struct("at", "surrogate", "kind"))).alias("drawn"))
    whole = F.array_join(F.transform("between", lambda part, i: F.concat(part, F.coalesce(F.get("drawn", i)["surrogate"], F.lit("")))), "")
    kinds = F.array_distinct(F.col("drawn.kind"))
    counts = F.map_from_arrays(kinds, F.transform(kinds, lambda k: F.size(F.filter("drawn.kind", lambda x: x == k))))
    changed = found.join(parts, row).select(
        *[(whole if c == text else F.col(f"own.`{c}`")).alias(c) for c in df.columns], counts.alias(name)
    )
    return rest.unionByName(changed), name
