"""Personal data replaced by surrogates of the same kind and format.

A surrogate is a keyed function of the entity, so all its mentions change alike in
every document, and without the key nobody can go back.  Digits replace digits and
letters letters, and punctuation stays; addresses keep a valid form, and names keep
their gender, script and number of words.  Each word of a name has a surrogate of its
own, so "Frau Anna Berg", "Frau Berg" and a later "Anna" still speak of one person.
Surrogates that two entities share, or that are themselves an entity of the texts, are
drawn again until all are distinct.  They grow with the draws, so that a format with few
values never runs out of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlake.llm.scratch import Scratch, broadcast_small

GROUP = "[0-9A-Fa-f]{1,4}"
SECRET_WORDS = r"(?<!\p{L})(?i:password|passwd|pwd|secret|token|api_key)"
# What is detected besides names; the first kind that matches at a place counts.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+(?<=[\w+-])@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}\b",
    "key": r"\bAKIA[0-9A-Z]{16}\b",
    # The first two conditions only rule out most places at little cost.
    "secret": r"(?<=[=:\s\"'])(?<=[=:]\s{0,2}[\"']?)(?<=" + SECRET_WORDS + r"[\"']?\s{0,2}[=:]{1,2}\s{0,2}[\"']?)(?:(?<=[\"'])[^\"'\n]++(?=[\"'])|[^\s\"'=:][^\s\"']*+)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip6": rf"(?<![\w:.])(?=[0-9A-Fa-f]{{0,4}}:[0-9A-Fa-f:]*)(?=[A-Fa-f:]*\d)(?:(?:{GROUP}:){{7}}{GROUP}|(?:{GROUP}(?::{GROUP}){{0,6}})?::(?:{GROUP}(?::{GROUP}){{0,6}})?)(?![\w:])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": r"(?<![\w.])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\w])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
}
# A reference to the card's separator keeps its number when the patterns stand together.
DETECT = "|".join(f"(?:{p})" for p in PATTERNS.values())
# What stands before a name, by the gender that it tells.
TITLES = {
    "man": "Mr|Herrn?|Monsieur|Señor|Sr|Don|господин",
    "woman": "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Señorita|Sra|Srta|Doña|госпожа",
    "person": "Dr|Dra|Prof|Professor|Doctor|(?i:my name is|ich heiße|je m'appelle|me llamo|меня зовут)",
}
NAME = r"\p{Lu}(?:\p{L}|['’-](?=\p{L})(?!s(?!\p{L})))+"  # without the s of "Berg's"
TITLE = rf"(?:{'|'.join(TITLES.values())})\.?\s"
NAMED = rf"(?<!\p{{L}})(?:{TITLE})+{NAME}(?: {NAME}){{0,2}}"
# Cuts a text into capitalised words and what lies between them.
CAPITALISED = rf"(?<!\p{{L}}){NAME}|(?s:.)[^\p{{Lu}}]*+"
# Syllables of invented names, and their endings, by script.
SYLLABLES = {"latin": "ba de fi go lu ma ne ri so tu va ke pi do la mi".split(), "cyrillic": "ба де фи го лу ма не ри со ту ва ке пи до ла ми".split()}
SAME_LENGTH = 3  # draws after which surrogates other than names grow
NAMES = ("man", "woman", "person", "family")  # given names by gender, and family names
ENDINGS = {"latin": {"woman": "na"}, "cyrillic": {"woman": "на"}}
OTHER_ENDING = {"latin": "n", "cyrillic": "н"}


def kind_of(value: Column) -> Column:
    """The kind of a detected value that is not a name."""
    out = F.when(value.contains("@"), "email").when(value.rlike(r"^AKIA[0-9A-Z]{16}$"), "key")
    out = out.when(value.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), "ip").when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn")
    out = out.when(value.rlike(r"^[0-9A-Fa-f]*:[0-9A-Fa-f:]*:[0-9A-Fa-f]*$"), "ip6")
    out = out.when(value.rlike(r"^\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d+$"), "card").when(value.rlike(r"^[+(\d][\d ().-]+$"), "phone")
    return out.when(value.rlike(r"^[A-Z]{2}\d{2}[A-Z0-9 ]{12,}$"), "iban").otherwise("secret")


def _full_ip6(value: Column) -> Column:
    """All eight groups of an address, without leading zeros."""
    groups = lambda part: F.filter(F.split(part, ":"), lambda g: g != "")
    before, after = groups(F.substring_index(value, "::", 1)), F.when(value.contains("::"), groups(F.substring_index(value, "::", -1))).otherwise(F.array().cast("array<string>"))
    zeros = F.array_repeat(F.lit("0"), F.greatest(8 - F.size(before) - F.size(after), F.lit(0)))
    return F.array_join(F.transform(F.concat(before, zeros, after), lambda g: F.regexp_replace(F.lower(g), "^0+(?=.)", "")), ":")


def canonical(kind: Column, value: Column) -> Column:
    """The same for all ways to write an entity."""
    plain = F.when(kind.isin("phone", "card", "ssn"), F.regexp_replace(value, r"\D", "")).when(kind == "ip6", _full_ip6(value))
    return plain.when(kind == "iban", F.replace(value, F.lit(" "), F.lit(""))).when(kind == "email", F.lower(value)).otherwise(value)


def _letters(code: Column) -> Column:
    return F.translate(code, "0123456789abcdef", "bcdfghjkmnpqrstv")


def _like(value: Column, code: Column, fixed: int = 0) -> Column:
    """``value`` with other digits and letters, by its alphanumeric characters in order; the first ``fixed`` stay."""
    digits, small = F.translate(code, "abcdef", "012345"), _letters(code)
    capital = F.upper(small)

    def step(state: Column, c: Column) -> Column:
        k = state["k"]
        pick = lambda alphabet: F.substring(alphabet, 1 + k % 64, F.lit(1))
        new = F.when(~c.rlike(r"^[\p{L}\d]$") | (k < fixed), c).when(c.rlike(r"^\d$"), pick(digits)).when(c.rlike(r"^\p{Lu}$"), pick(capital)).otherwise(pick(small))
        return F.struct(F.concat(state["out"], new).alias("out"), (k + c.rlike(r"^[\p{L}\d]$").cast("int")).alias("k"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("k"))
    return F.aggregate(F.split(value, ""), start, step, lambda state: state["out"])


def _recoded(value: Column, code: Column) -> Column:
    """``value`` with other digits and letters by their place; linear in its length, which has no limit."""
    small, digits = _letters(code), F.translate(code, "abcdef", "012345")

    def new(c: Column, at: Column) -> Column:
        pick = lambda alphabet: F.substring(alphabet, 1 + at % 64, F.lit(1))
        return F.when(c.rlike(r"^\d$"), pick(digits)).when(c.rlike(r"^\p{Lu}$"), F.upper(pick(small))).when(c.rlike(r"^\p{L}$"), pick(small)).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), new), "")


def _name(kind: Column, code: Column, attempt: Column, script: str) -> Column:
    """An invented word for one word of a name."""
    syllables = F.array(*map(F.lit, SYLLABLES[script]))
    syllable = lambda digit: F.element_at(syllables, 1 + F.conv(digit, 16, 10).cast("int"))
    word = F.transform(F.split(F.concat(F.left(code, F.lit(4)), F.right(code, attempt)), ""), syllable)
    ending = F.lit(OTHER_ENDING[script])
    for gender, own in ENDINGS[script].items():
        ending = F.when(kind == gender, own).otherwise(ending)
    return F.initcap(F.concat(F.array_join(word, ""), ending))


def surrogate(kind: Column, value: Column, code: Column, attempt: Column) -> Column:
    """The surrogate of one mention; ``code`` is the entity's 64 hexadecimal digits in this attempt."""
    octet = lambda at: F.conv(F.substring(code, at, 2), 16, 10)
    more = F.greatest(attempt - SAME_LENGTH, F.lit(0))
    letters, digits = F.right(_letters(code), more), F.right(F.translate(code, "abcdef", "012345"), more)
    out = F.when(kind == "email", F.concat(_like(F.substring_index(value, "@", 1), code), F.lit("."), F.substring(_letters(code), 40, 6), letters, F.lit("@example.org")))
    # Private addresses, then those of the reserved range from 240 on.
    first = F.when(more == 0, "10").otherwise((F.conv(F.substring(code, 7, 1), 16, 10).cast("int") + 240).cast("string"))
    out = out.when(kind == "ip", F.concat_ws(".", first, octet(1), octet(3), octet(5)))
    out = out.when(kind.isin("phone", "card"), F.concat(_like(value, code, 1), digits)).when(kind == "ssn", F.concat(_like(value, code), digits))
    out = out.when(kind == "key", F.concat(_like(value, code, 4), F.upper(letters))).when(kind == "iban", F.concat(_like(value, code, 2), digits))
    # A local address of the newer form has 56 bits of its own.
    groups = [F.substring(code, at, 4) for at in (3, 7, 11, 15, 19, 23, 27)]
    out = out.when(kind == "ip6", F.concat_ws(":", F.concat(F.lit("fd"), F.left(code, F.lit(2))), *groups))
    name = kind.isin(*NAMES)
    out = out.when(name & value.rlike(r"^\p{IsCyrillic}"), _name(kind, code, attempt, "cyrillic")).when(name, _name(kind, code, attempt, "latin"))
    # A secret of punctuation alone has nothing that could change alike.
    return out.when(value.rlike(r"[\p{L}\d]"), F.concat(_recoded(value, code), letters)).otherwise(F.substring(_letters(code), 1, 12))


def entity_code(key: str, attempt: Column) -> Column:
    """64 hexadecimal digits for the columns ``kind`` and ``entity``, which only the key tells."""
    return F.sha2(F.concat_ws("\u0001", F.lit(key), "kind", "entity", attempt), 256)


def drawn_again(entities: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """The entities (kind, entity) whose first surrogate is not theirs alone: kind, name (a hash
    of the entity) and the attempt under which all surrogates are distinct."""
    space = F.when(F.col("kind").isin(*NAMES), "name").otherwise(F.col("kind"))
    real = entities.select(space.alias("space"), F.col("entity").alias("new"), F.lit(True).alias("real")).distinct()
    open_, done = entities.withColumn("attempt", F.lit(0)), None
    while True:
        new = canonical(F.col("kind"), surrogate(F.col("kind"), F.col("entity"), entity_code(key, F.col("attempt")), F.col("attempt")))
        drawn = open_.withColumn("space", space).withColumn("new", new).withColumn("settled", F.lit(False))
        rows = drawn if done is None else drawn.unionByName(done.withColumn("settled", F.lit(True)))
        order = Window.partitionBy("space", "new").orderBy(F.desc("settled"), "kind", "entity")
        rows = rows.withColumn("nth", F.row_number().over(order)).join(real, ["space", "new"], "left")
        rows = scratch.store(rows.withColumn("good", F.col("settled") | (F.col("nth") == 1) & F.col("real").isNull()))
        done = rows.where("good").select("kind", "entity", "attempt", "space", "new")
        open_ = rows.where("not good").select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        if open_.isEmpty():
            return done.where("attempt > 0").select("kind", F.md5("entity").alias("name"), "attempt")


def _mentions(found: DataFrame) -> DataFrame:
    """Row, place and value of each finding, and the words of each row's names with place -1."""
    values = found.select("row", F.posexplode("values").alias("at", "value")).withColumn("kind", kind_of(F.col("value")))
    name = F.explode("names").alias("named")
    gender = F.lit("person")
    for kind in ("woman", "man"):
        gender = F.when(F.col("named").rlike(rf"^(?:{TITLE})*?(?:{TITLES[kind]})\.?\s"), kind).otherwise(gender)
    parts = F.split(F.regexp_replace("named", rf"^(?:{TITLE})+", ""), " ")
    words = found.select("row", name).select("row", gender.alias("gender"), F.size(parts).alias("n"), F.posexplode(parts).alias("nth", "value"))
    words = words.withColumn("kind", F.when(F.col("nth") == F.col("n") - 1, "family").otherwise(F.col("gender")))
    # A word that is a given name in one place and stands alone in another is the given name.
    rank = F.array_position(F.array(*map(F.lit, NAMES)), F.col("kind"))
    words = words.groupBy("row", "value").agg(F.min_by("kind", rank).alias("kind")).withColumn("at", F.lit(-1))
    return values.unionByName(words).withColumn("entity", canonical(F.col("kind"), F.col("value")))


def _rewritten() -> tuple[Column, Column, Column]:
    """New words by old ones, the findings, and with both (columns ``words`` and ``findings``) the text in pieces (new, kind), from the columns ``text`` and ``new``; pieces that stay have no kind."""
    words = F.map_from_entries(F.transform(F.filter("new", lambda x: x["at"] < 0), lambda x: F.struct(x["value"], F.struct(x["new"].alias("new"), x["kind"].alias("kind")))))
    findings = F.transform(F.filter("new", lambda x: x["at"] >= 0), lambda x: F.struct(x["new"].alias("new"), x["kind"].alias("kind")))
    same = lambda piece: F.struct(piece.alias("new"), F.lit(None).cast("string").alias("kind"))

    def gap(between: Column) -> Column:
        pieces = F.transform(F.regexp_extract_all(between, F.lit(CAPITALISED), F.lit(0)), lambda c: F.coalesce(F.try_element_at("words", c), same(c)))
        return F.when(F.size("words") > 0, pieces).otherwise(F.array(same(between)))

    return words, findings, F.flatten(F.transform(F.split("text", DETECT, -1), lambda between, at: F.concat(gap(between), F.slice("findings", at + 1, 1))))


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with surrogates in place of e-mail and IP addresses, phone, card, account and
    social security numbers, keys, passwords, and names.

    A name is found where a title or a phrase like "my name is" stands before it; from
    then on each of its words is replaced everywhere in that text.  Names that no text
    introduces so stay.  ``key`` must be secret: who has it can test guesses.

    Returns one row for each row of ``docs``: id, text, n_entities (mentions replaced),
    kinds (of the mentions, in order; a name of several words is one mention of its first
    word's kind).  A null text stays null.  Texts without such data stay as they are.
    """
    spark = docs.sparkSession
    scratch, texts = Scratch(spark, "surrogates"), Scratch(spark, "texts")
    find = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.store(rows.select("id", "text", F.monotonically_increasing_id().alias("row"), find(DETECT).alias("values"), find(NAMED).alias("names")))
    hit = F.coalesce(F.size("values") + F.size("names") > 0, F.lit(False)) & F.col("text").isNotNull()
    found = scratch.store(_mentions(rows.where(hit)))
    again = scratch.store(drawn_again(scratch.store(found.select("kind", "entity").distinct()), key, scratch))
    attempt = F.coalesce("attempt", F.lit(0))
    new = found.withColumn("name", F.md5("entity")).join(broadcast_small(again), ["kind", "name"], "left")
    new = new.select("row", "at", "value", "kind", surrogate(F.col("kind"), F.col("value"), entity_code(key, attempt), attempt).alias("new"))
    new = scratch.store(new.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "value", "kind", "new"))).alias("new")))
    scratch.clear(keep=1)

    words, findings, pieces = _rewritten()
    changed = rows.where(hit).select("id", "text", "row").join(new, "row").withColumns({"words": words, "findings": findings}).withColumn("pieces", pieces)
    # The later words of one name follow a name and a space.
    piece = lambda at: F.get("pieces", at)
    follows = lambda at: F.coalesce(piece(at)["kind"].isin(*NAMES) & (piece(at - 1)["new"] == " ") & piece(at - 2)["kind"].isin(*NAMES), F.lit(False))
    kinds = F.filter(F.transform("pieces", lambda x, at: F.when(~follows(at), x["kind"])), lambda kind: kind.isNotNull())
    changed = changed.select("id", F.array_join(F.col("pieces.new"), "").alias("text"), kinds.alias("kinds"))
    out = rows.where(~hit).select("id", "text", F.expr("cast(array() as array<string>)").alias("kinds")).unionByName(changed)
    return out.select(F.col("id").alias(id_col), "text", F.size("kinds").cast("long").alias("n_entities"), "kinds")
