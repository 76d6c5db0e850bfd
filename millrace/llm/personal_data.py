"""Replace personal data in texts by surrogates that keep its form.

E-mail addresses, telephone, card, account and other personal numbers, network
addresses, access keys and names are found by one pattern. A name counts if it has
a title, or begins with one of the given names below. Each value gets a surrogate that depends on a secret key and on the detected value alone, so a value reads the same wherever it occurs, and related values stay related: a
number written with other punctuation, or without its country code, gets the
same new digits, and a surname the same new surname with or without a given name.

*Mentions.* Where a text names somebody, the words of that name are replaced in the
rest of the text too, so a plain "Smith" follows "Mr. John Smith".

*Distinctness.* Digits and network addresses go through a keyed permutation of
all numbers of their length, so two values never share a surrogate. E-mail and
longer network addresses and keys draw 60 random bits or more. The words of names
draw theirs from short lists, to look like names, and there two may meet.
``redraws`` finds those in a collection: the first one keeps its surrogate, and only
the others draw again. So documents that are added later change nothing else.

*Form.* Digits replace digits, and letters letters of the same case; brackets,
blanks and the country code stay. A name keeps its title and gets a given name
of the gender that the title states, or that its ending suggests, in the same script.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import materialize

#: A word of a name, without a possessive ending.
_WORD = r"\p{L}++(?:['-]\p{L}{2,}+)*+"
_NAME = rf"(?=\p{{Lu}}[\p{{L}}'-]){_WORD}"

#: Given names by script and gender, and syllables that surnames are made of.
GIVEN_NAMES = {
    ("latin", "female"): "Anna Clara Elena Emma Eva Ida Julia Laura Lena Maria Nina Nora Olga Paula Rosa Sara".split(),
    ("latin", "male"): "Adam Anton Bruno David Emil Felix Hugo Ivan Jonas Karl Leo Martin Oscar Paul Simon Victor".split(),
    ("cyrillic", "female"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Иван Олег Павел Юрий".split(),
}
SYLLABLES = {
    "latin": "ba de fi go hu ka le mi no pu ra se ti vo wu za".split(),
    "cyrillic": "ба де фи го ху ка ле ми но пу ра се ти во ву за".split(),
}

_TITLE = r"(?:Mrs?|Ms|Miss|Dr|Prof|Herrn?|Frau|Señora?|Sra?|Mme|Monsieur|Madame|Г-жа|Г-н)\.? "
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_HEX = "[0-9a-fA-F]{1,4}"

#: What is looked for, most specific first.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\.[A-Za-z]{2,}",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "address6": rf"(?={_HEX}:)(?<!:)(?=[a-fA-F:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|{_HEX}(?::{_HEX}){{0,5}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)"
    r"(?![\w:])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)|(?<![\w+.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\d-])",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "number": r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])|(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "secret": r"(?<!\w)(?:AKIA|ASIA|ghp_|gho_|sk_live_|xox[bp]-)[A-Za-z0-9-]{16,}|(?<!\w)[0-9a-f]{24,128}(?!\w)",
    "name": rf"(?<!\w)(?=\p{{Lu}}\p{{L}})(?:{_TITLE}{_NAME}(?: {_NAME})?|(?:{_GIVEN}) {_NAME})",
}
#: Nothing starts inside a word, which rules out most places at once.
PATTERN = rf"(?<!\w)(?:{'|'.join(PATTERNS.values())})"
_FEMALE = r"^(?:Mrs|Ms|Miss|Frau|Señora|Sra|Mme|Madame|Г-жа)(?!\w)"
_MALE = r"^(?:Mr|Herrn?|Señor|Sr|Monsieur|Г-н)(?!\w)"

#: How often the word of a name, given or surname, has drawn again: null for never.
Redraws = Callable[[str, Column], Column]


def _draw(key: str, purpose: str, *values: Column) -> Column:
    """A keyed hash as hexadecimal digits."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(purpose), *[v.cast("string") for v in values]), 256)


def _number(digits: Column) -> Column:
    """A long from up to fifteen hexadecimal digits."""
    return F.conv(digits, 16, 10).cast("long")


def _permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, length: Column) -> Column:
    """Keyed permutation of pairs below the two sizes: a Feistel network of six rounds."""

    def turn(pair: Column, step: Column) -> Column:
        draw = lambda other: _number(F.substring(_draw(key, "digits", length, step, other), 1, 15))
        odd = step % 2 == 1
        return F.struct(
            F.when(odd, (pair["a"] + draw(pair["b"])) % left_size).otherwise(pair["a"]).alias("a"),
            F.when(odd, pair["b"]).otherwise((pair["b"] + draw(pair["a"])) % right_size).alias("b"),
        )

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(6)), start, turn)


def _new_digits(digits: Column, lead: Column, key: str) -> Column:
    """The digits with all after the first ``lead`` permuted, whatever stands before the last of those."""
    n = F.length(digits) - lead
    half = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    left, right = F.substr(digits, lead + 1, half), F.substr(digits, lead + half + 1)
    pair = _permute(left, right, size(half), size(n - half), key, F.concat_ws("/", F.substr(digits, lead, F.lit(1)), n))
    join = lambda p: F.concat(
        F.substr(digits, F.lit(1), lead),
        F.lpad(p["a"].cast("string"), half, "0"),
        F.lpad(p["b"].cast("string"), n - half, "0"),
    )
    return F.get(F.transform(F.array(pair), join), 0)


def _in_form(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn."""
    before = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i), "[^0-9]", ""))
    sign = lambda i: F.substr(value, i, F.lit(1))
    places = F.sequence(F.lit(1), F.length(value))
    return F.array_join(
        F.transform(places, lambda i: F.when(sign(i).rlike("[0-9]"), F.substr(digits, before(i), F.lit(1))).otherwise(sign(i))), ""
    )


def _letters(drawn: Column, count: int) -> Column:
    """So many letters, drawn from two hexadecimal digits each."""
    return F.array_join(
        F.transform(
            F.sequence(F.lit(0), F.lit(count - 1)),
            lambda i: F.char(_number(F.substr(drawn, i * 2 + 1, F.lit(2))) % 26 + 97),
        ),
        "",
    )


def _never(kind: str, word: Column) -> Column:
    return F.lit(None).cast("int")


def _name(value: Column, key: str, redraws: Redraws) -> Column:
    """The title, then a new given name, if there is one, and surname, each drawn from its own word."""
    given, surname = _given_name(value), _surname(value)
    both = F.concat_ws(" ", _new_given_name(value, given, key, redraws), _new_surname(surname, key, redraws))
    return F.concat(F.regexp_extract(value, f"^{_TITLE}", 0), both)


def _pick(names: list[str], drawn: Column, i: Column | int) -> Column:
    return F.get(F.array(*map(F.lit, names)), (_number(F.substr(drawn, F.lit(1 + 2 * i), F.lit(2))) % len(names)).cast("int"))


def _new_given_name(name: Column, given: Column, key: str, redraws: Redraws) -> Column:
    """A given name, with one more behind a hyphen for each time that it drew again."""
    drawn, again = _draw(key, "given", given), F.coalesce(redraws("given", given), F.lit(0))
    female = name.rlike(_FEMALE) | (~name.rlike(_MALE) & given.rlike("[aа]$"))
    out = F.when(given.isNull(), F.lit(None).cast("string"))
    for (script, gender), names in GIVEN_NAMES.items():
        fits = (given.rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic")) & (female == F.lit(gender == "female"))
        out = out.when(fits, F.array_join(F.transform(F.sequence(F.lit(0), again), lambda i: _pick(names, drawn, i)), "-"))
    return out


def _new_surname(surname: Column, key: str, redraws: Redraws) -> Column:
    drawn = _draw(key, "surname", surname, redraws("surname", surname))
    latin, cyrillic = (
        F.initcap(F.concat(*[_pick(SYLLABLES[script], drawn, i) for i in range(6)])) for script in ("latin", "cyrillic")
    )
    return F.when(surname.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(latin)


def _words(name: Column) -> Column:
    """The words of a name without its title."""
    return F.split(F.regexp_replace(name, f"^{_TITLE}", ""), " ")


def _surname(name: Column) -> Column:
    return F.element_at(_words(name), -1)


def _given_name(name: Column) -> Column:
    """The word before the surname, or null."""
    return F.when(F.size(_words(name)) > 1, F.get(_words(name), 0))


def kind_of(value: Column) -> Column:
    """Which pattern a detected value fits."""
    out = F.when(F.lit(False), "")
    for kind, pattern in PATTERNS.items():
        out = out.when(value.rlike(f"^(?:{pattern})$"), kind)
    return out.otherwise("secret")


def surrogate(value: Column, key: str, redraws: Redraws = _never) -> Column:
    """The replacement of one detected value."""
    kind, digits = kind_of(value), F.regexp_replace(value, "[^0-9]", "")
    email = F.concat(_letters(_draw(key, "email", F.lower(value)), 20), F.lit("@example.com"))
    part = lambda i: F.get(F.split(value, r"\."), i).cast("long")
    pair = _permute(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key, F.lit("address"))
    dotted = lambda p: F.concat_ws(".", *[F.floor(x) for side in (p["a"], p["b"]) for x in (side / 256, side % 256)])
    drawn = F.concat(_draw(key, "secret", value), _draw(key, "more", value))
    groups = F.regexp_extract_all(_draw(key, "address6", F.lower(value)), F.lit("[0-9a-f]{4}"), F.lit(0))
    lead = F.regexp_extract(value, r"^(?:AKIA|ASIA|ghp_|gho_|sk_live_|xox[bp]-)", 0)
    body = F.substr(drawn, F.lit(1), F.length(value) - F.length(lead))
    return (
        F.when(kind == "email", email)
        .when(kind == "address", F.get(F.transform(F.array(pair), dotted), 0))
        .when(kind == "phone", _in_form(value, _new_digits(digits, F.greatest(F.length(digits) - 9, F.lit(1)), key)))
        .when(kind == "address6", F.concat(F.lit("2001:db8:"), F.array_join(F.slice(groups, 1, 6), ":")))
        .when(kind.isin("number", "account"), _in_form(value, _new_digits(digits, F.lit(1), key)))
        .when(kind == "name", _name(value, key, redraws))
        .otherwise(F.concat(lead, F.when(lead.rlike("^A"), F.upper(body)).otherwise(body)))
    )


def _found(text: Column) -> Column:
    """All detected values of a text, in order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PATTERN), F.lit(0))


def redraws(documents: DataFrame, secret: str) -> DataFrame:
    """Words of names that draw their surrogate again, because an earlier word has the same: kind, word, times.

    Of the words that met, the one that drew least often stays, then the first in
    alphabetical order.
    """
    names = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PATTERNS["name"]), F.lit(0))
    name = F.col("name")
    words = F.array(
        F.struct(F.lit("given").alias("kind"), _given_name(name).alias("word")),
        F.struct(F.lit("surname").alias("kind"), _surname(name).alias("word")),
    )
    found = documents.select(F.explode(names).alias("name")).select("name", F.inline(words)).filter("word is not null")
    # A given name has a surrogate for each gender; one name stands for all with such a title.
    found = found.groupBy("kind", "word", name.rlike(_FEMALE), name.rlike(_MALE)).agg(F.min("name").alias("name"), F.lit(0).alias("times"))
    while True:
        found = materialize(found.select("kind", "word", "name", "times"))
        times = lambda kind, word: F.when(F.col("times") > 0, F.col("times"))
        new = F.when(F.col("kind") == "given", _new_given_name(name, F.col("word"), secret, times)).otherwise(
            _new_surname(F.col("word"), secret, times)
        )
        drawn = found.withColumn("new", new)
        first = drawn.groupBy("kind", "new").agg(
            F.min(F.struct("times", "word")).alias("first"), F.max("word").alias("last"), F.min("word").alias("least")
        )
        met = first.filter("least != last").select("kind", "new", F.col("first.word").alias("stays"))
        if met.isEmpty():
            return found.filter("times > 0").groupBy("kind", "word").agg(F.max("times").alias("times"))
        again = drawn.join(met, ["kind", "new"]).filter("word != stays").select("kind", "word").distinct()
        again = again.withColumn("again", F.lit(1))
        found = found.join(again, ["kind", "word"], "left").withColumn("times", F.col("times") + F.coalesce("again", F.lit(0)))


def replace_personal_data(documents: DataFrame, secret: str, again: DataFrame | None = None) -> DataFrame:
    """Documents with surrogates in ``text``, and ``n_replaced``, their number.

    ``secret`` keys the surrogates: without it nobody can tell which value one
    stands for. ``again`` has the words that draw again, by default those that
    :func:`redraws` finds in ``documents``; keep it with the secret to treat another
    collection alike. A null text stays null, with none replaced, and text without
    personal data stays as it is. Words of a name count one by one where they stand
    alone; one that several names share follows the first. All rows and other columns
    are kept, repeated rows each for itself. An empty table gives an empty result.
    """
    if again is None:
        again = redraws(documents, secret)
    names = F.filter("found", lambda value: value.rlike(f"^(?:{PATTERNS['name']})$"))
    words = lambda names: F.concat(F.transform(names, _surname), F.transform(names, _given_name))
    rows = documents.select(F.struct("*").alias("row"), _found(F.col("text")).alias("found"))
    rows = rows.select("row", "found", names.alias("names"))
    times = _never
    if not again.isEmpty():
        rows = _with_redraws(rows, words, again)
        times = lambda kind, word: F.element_at("times", F.concat(F.lit(f"{kind} "), word))
    rows = rows.select(
        "*",
        words(F.col("names")).alias("old"),
        words(F.transform("names", lambda name: _name(name, secret, times))).alias("new"),
    )
    place = lambda word: F.array_position("old", word).cast("int")
    parts = lambda text: F.regexp_extract_all(text, F.lit(rf"{_WORD}|\P{{L}}++"), F.lit(0))
    renamed = lambda text: F.array_join(
        F.transform(parts(text), lambda part: F.coalesce(F.get("new", place(part) - 1), part)), ""
    )
    between, named = F.split("row.text", PATTERN, -1), F.size("old") > 0
    mentions = F.size(F.filter(F.flatten(F.transform(between, parts)), lambda part: place(part) > 0))
    new = F.transform("found", lambda value: surrogate(value, secret, times))
    text = F.array_join(
        F.zip_with(
            F.when(named, F.transform(between, renamed)).otherwise(between),
            new,
            lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))),
        ),
        "",
    )
    changed = F.when(F.size("found") > 0, text).otherwise(F.col("row.text"))
    count = F.size("found") + F.when(named, mentions).otherwise(0)
    kept = [changed.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "n_replaced"]
    return rows.select(*kept, count.alias("n_replaced"))


def _with_redraws(rows: DataFrame, words: Callable[[Column], Column], again: DataFrame) -> DataFrame:
    """Add ``times``, a map with the words of a row's names that draw again.

    Rows are joined by their list of names, so names that many rows share are looked up once.
    """
    named = rows.select("names").filter(F.size("names") > 0).distinct().select("names", F.explode(words(F.col("names"))).alias("word"))
    entry = F.struct(F.concat_ws(" ", "kind", "word"), "times")
    found = named.distinct().join(again, "word").groupBy("names").agg(F.map_from_entries(F.collect_set(entry)).alias("times"))
    return rows.join(found, "names", "left").withColumn("times", F.coalesce("times", F.create_map().cast("map<string,int>")))


def anonymise_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal data replaced."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return replace_personal_data(documents, "corpus").select("doc_id", "n_replaced", "text")
