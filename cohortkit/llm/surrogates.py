"""Personal data and secrets replaced by keyed surrogates.

Every detected entity gets a replacement of its own kind and format: digits for
digits, letters for letters of the same script and case, a name of the same
gender.  The replacement depends on a secret key and the entity alone, so an
entity reads the same everywhere, however it is written, and documents can be
rewritten without looking anything up.  A check over all entities finds those
whose replacements would coincide with each other's or with a real entity; these
few are drawn again.  Everything is a DataFrame expression.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import broadcast_if_small, read_table, store
from cohortkit.llm.given_names import MEN, WOMEN, any_of

TITLES = r"(?:Mrs?|Ms|Miss|Dr|Prof(?:essor)?|Herrn?|Frau|Señora?|Señorita|Sra?|Monsieur|Madame|Mlle|Mme|Господин|Госпожа)"
WOMENS_TITLES = r"^(?:Mrs|Ms|Miss|Frau|Señora|Señorita|Sra|Madame|Mlle|Mme|Госпожа)\b"
CYRILLIC_NAME = r"\p{IsCyrillic}"
_TITLED = rf"(?:{TITLES}\.? )"
_SURNAME = r"\p{Lu}(?:\p{L}|['’-](?=\p{L}{2}))+"
_GIVEN = rf"{any_of(MEN + WOMEN)}(?:-\p{{Lu}}\p{{L}}+)?(?!\p{{L}})"
#: What may stand between a given name and a surname, and before a surname.
_PARTICLE = r"(?:van|von|der|den|de|del|della|di|da|du|la|le|bin|al|zu)"
_BETWEEN = rf"(?: (?:{_GIVEN}(?= (?:\p{{Lu}}|{_PARTICLE} ))|\p{{Lu}}\.|{_PARTICLE}))"
#: Kinds of entity with their patterns. The first that fits wins.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)+",
    "key": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,64}|(?:gh[pousr]|sk|xox[abp])[_-][A-Za-z0-9_-]{16,})(?![A-Za-z0-9])",
    "password": r"(?i:(?<![a-z])(?:password|passwd|pwd|secret|api_?key|token)\s?[=:]\s?)[\"']?(?=[^\s\"']*[\p{L}\p{N}])[^\s\"']{6,}",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<!\d)(?:\d{4}[ -]){3}\d{1,7}(?!\d)|(?<!\d)\d{13,19}(?!\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}(?!\d)|(?<!\d)\+\d{8,15}(?!\d)",
    "number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:{_TITLED}*{_GIVEN}{_BETWEEN}* {_SURNAME}|{_TITLED}+(?:{_PARTICLE} )*{_SURNAME}(?: {_SURNAME})?)",
}
#: What a key, password or number keeps of its start: its label, country or issuer.
FIXED_STARTS = r"(?i)^((?:password|passwd|pwd|secret|api_?key|token)\s?[=:]\s?[\"']?|AKIA|[A-Z]{2}(?=\d{2})|\+\d{1,3}(?=[ .(-])|\d(?=[\d -]{12,}$)|)"


def _either(*kinds: str) -> str:
    return "|".join(PATTERNS[k] for k in kinds)


#: Any entity. After a Latin letter only what begins with a digit, "+" or "(" can start. That is
#: looked at first, as it spares most places of a text the patterns themselves.
ANY_ENTITY = (
    r"(?<![A-Za-z](?![\d+(]))(?:"
    + _either("email", "key", "password", "iban")
    + rf"|(?=[\d+(])(?:{_either('address', 'card', 'phone', 'number')})|{PATTERNS['name']})"
)

#: Characters are replaced by others of the same group.
ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
#: Draws after which surrogates grow longer, by one character each, so that a free one always exists.
SAME_LENGTH_DRAWS = 2
#: Given names by script and gender.
GIVEN_NAMES = {
    (False, False): ["Adam", "Benjamin", "Daniel", "David", "Felix", "Gabriel", "Leo", "Lucas", "Martin", "Oscar", "Paul", "Samuel", "Simon", "Thomas", "Victor"],
    (False, True): ["Alice", "Anna", "Carla", "Clara", "Diana", "Elena", "Emma", "Eva", "Julia", "Laura", "Lina", "Maria", "Nora", "Sara", "Sofia"],
    (True, False): ["Андрей", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
    (True, True): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"],
}


def _kind(mention: Column) -> Column:
    """Which pattern a mention fits as a whole."""
    kinds = list(PATTERNS.items())
    return reduce(lambda rest, k: F.when(F.rlike(mention, F.lit(f"^(?:{k[1]})$")), k[0]).otherwise(rest), kinds[-2::-1], F.lit(kinds[-1][0]))


def _identity(kind: Column, mention: Column) -> Column:
    """What the written forms of one entity share, after its kind."""
    value = (
        F.when(kind == "email", F.lower(mention))
        .when(kind == "phone", F.right(F.regexp_replace(mention, r"\D", ""), F.lit(9)))
        .when(kind.isin("card", "iban"), F.regexp_replace(mention, r"[ -]", ""))
        .when(kind == "name", F.regexp_extract(mention, r"(\S+)$", 1))
        .otherwise(mention)
    )
    return F.concat(kind, F.lit(":"), value)


def _given_identity(mention: Column) -> Column:
    """Gender and given names of a person, which are an entity of their own; empty if none are given."""
    given = F.regexp_extract(mention, rf"^{_TITLED}*(.+) \S+$", 1)
    given = F.when(F.rlike(given, F.lit(rf"^{_TITLED}*(?:{TITLES}\.?|{_PARTICLE}(?: {_PARTICLE})*)$")), "").otherwise(given)
    first = F.regexp_extract(given, r"^[^ -]+", 0)
    woman = F.when(first.isin(WOMEN), True).when(first.isin(MEN), False).otherwise(F.rlike(mention, F.lit(WOMENS_TITLES)))
    return F.when(given == "", "").otherwise(F.concat(F.when(woman, "given:w:").otherwise("given:m:"), given))


def _entities(mentions: Column) -> Column:
    """Mentions as structs of mention, kind and identity.

    Each step is a transform of its own, so that later ones refer to its result
    instead of repeating it.
    """
    kinds = F.transform(mentions, lambda m: F.struct(m.alias("mention"), _kind(m).alias("kind")))
    return F.transform(
        kinds,
        lambda e: F.struct(
            e["mention"],
            e["kind"],
            _identity(e["kind"], e["mention"]).alias("identity"),
            F.when(e["kind"] == "name", _given_identity(e["mention"])).otherwise("").alias("given"),
        ),
    )


def _draw(seed: Column, at: Column, size: Column) -> Column:
    return F.pmod(F.xxhash64(seed, at), size).cast("int")


def _rewritten(text: Column, seed: Column) -> Column:
    """Every letter and digit replaced within its alphabet; the place counts from the end."""
    size = F.length(text)

    def place(char: Column, i: Column) -> Column:
        other = F.when(F.rlike(char, F.lit(r"\p{Lu}")), ALPHABETS[4]).when(F.rlike(char, F.lit(r"[\p{L}\p{N}]")), ALPHABETS[2]).otherwise(char)
        letters = reduce(lambda rest, a: F.when(F.contains(F.lit(a), char), F.lit(a)).otherwise(rest), ALPHABETS, other)
        right = F.length(F.translate(F.substring(text, i + 2, size), " ()-.+", ""))
        return F.struct(letters.alias("letters"), right.alias("right"))

    def swap(c: Column) -> Column:
        return F.substring(c["letters"], _draw(seed, c["right"], F.length(c["letters"])) + 1, F.lit(1))

    return F.array_join(F.transform(F.transform(F.split(text, ""), place), swap), "")


def _parts(entity: Column, key: str, draw: Column) -> Column:
    """The entity's seed, what stays at its start, and what is rewritten."""
    mention, kind = entity["mention"], entity["kind"]
    fixed = (
        F.when(kind == "name", F.regexp_extract(mention, rf"^({_TITLED}*)", 1))
        .when(kind == "email", F.lit(""))
        .otherwise(F.regexp_extract(mention, FIXED_STARTS, 1))
    )
    rewritten = (
        F.when(kind == "email", F.regexp_extract(mention, r"^([^@]+@[^.]+)", 1))
        .when(kind == "name", F.regexp_extract(mention, r"(\S+)$", 1))
        .otherwise(F.regexp_replace(mention, FIXED_STARTS, ""))
    )
    last = F.regexp_extract(rewritten, r"([\p{L}\p{N}])[^\p{L}\p{N}]*$", 1)
    more = F.repeat(F.when(last == "", "x").otherwise(last), draw - SAME_LENGTH_DRAWS)
    rewritten = F.when(draw > SAME_LENGTH_DRAWS, F.concat(rewritten, more)).otherwise(rewritten)
    seed = F.sha2(F.concat_ws("\n", F.lit(key), entity["identity"], draw.cast("string")), 256)
    return F.struct(kind.alias("kind"), draw.alias("draw"), seed.alias("seed"), fixed.alias("fixed"), rewritten.alias("rest"))


def _given_name(identity: Column, key: str, draw: Column) -> Column:
    """A given name of the same script and gender; each further draw joins one more name to it."""
    cyrillic, woman = F.rlike(identity, F.lit(CYRILLIC_NAME)), F.startswith(identity, F.lit("given:w:"))
    seed = F.concat_ws("\n", F.lit(key), identity, draw.cast("string"))
    joined = F.lit("")
    for (script, gender), names in GIVEN_NAMES.items():
        pick = lambda k: F.get(F.array(*map(F.lit, names)), _draw(F.sha2(seed, 256), k, F.lit(len(names))))
        some = F.array_join(F.transform(F.sequence(F.lit(0), draw), pick), "-")
        joined = F.when((cyrillic == script) & (woman == gender), some).otherwise(joined)
    return joined


def surrogates(entities: Column, key: str, draw) -> Column:
    """Replacements for an array of entities; ``draw(identity)`` says how often each has been drawn again."""

    def given_name(e: Column) -> Column:
        return F.when(e["given"] == "", "").otherwise(F.concat(_given_name(e["given"], key, draw(e["given"])), F.lit(" ")))

    def built(p: Column) -> Column:
        octet = lambda n, low, size: (_draw(p["seed"], F.lit(n), F.lit(size)) + low).cast("string")
        address = F.concat_ws(".", octet(0, 240, 15), octet(1, 0, 256), octet(2, 0, 256), octet(3, 1, 254))
        long_address = F.concat_ws(":", F.lit("fd00"), *[F.substring(p["seed"], at, 4) for at in range(1, 29, 4)])
        address = F.when(p["draw"] > SAME_LENGTH_DRAWS, long_address).otherwise(address)
        end = F.when(p["kind"] == "email", ".example").otherwise("")
        return F.when(p["kind"] == "address", address).otherwise(F.concat(p["fixed"], p["given"], _rewritten(p["rest"], p["seed"]), end))

    return F.transform(F.transform(entities, lambda e: _parts(e, key, draw(e["identity"])).withField("given", given_name(e))), built)


def redrawn_entities(mentions: DataFrame, key: str) -> DataFrame:
    """(identity, draw) of the entities whose first surrogates clash.

    ``mentions`` has one column, mention.  Of entities that would share a
    surrogate the first keeps it; the others, and all whose surrogate is a real
    entity, are drawn again until nothing clashes.  Given names are entities of
    their own, so that people who share a surname stay apart; their surrogates
    may be real given names.
    """
    known = mentions.select(F.inline(_entities(F.array("mention"))))
    entities = known.groupBy("identity").agg(F.min("mention").alias("mention"), F.first("kind").alias("kind"))
    given = known.where("given != ''").select(F.col("given").alias("identity"), F.lit("").alias("mention"), F.lit("given").alias("kind"))
    entities = store(entities.unionByName(given.distinct()).withColumn("draw", F.lit(0)), "entities")
    real = entities.select(F.col("identity").alias("new"))
    while True:
        own = F.array(F.struct("mention", "kind", "identity", F.lit("").alias("given")))
        text = F.explode(surrogates(own, key, lambda _: F.col("draw"))).alias("text")
        others = entities.where("kind != 'given'").select("identity", "draw", text)
        others = others.select("identity", "draw", _entities(F.array("text"))[0]["identity"].alias("new"))
        names = F.concat(F.lit("new "), _given_name(F.col("identity"), key, F.col("draw"))).alias("new")
        drawn = store(others.unionByName(entities.where("kind = 'given'").select("identity", "draw", names)), "drawn")
        first = drawn.groupBy("new").agg(F.min(F.struct("draw", "identity")).alias("first"), F.count("*").alias("n")).where("n > 1")
        shared = drawn.join(first, "new").where(F.col("identity") != F.col("first.identity")).select("identity")
        clashes = store(shared.unionByName(drawn.join(real, "new", "left_semi").select("identity")).distinct(), "clashes")
        if clashes.isEmpty():
            return entities.where("draw > 0").select("identity", "draw")
        again = clashes.withColumn("more", F.lit(1))
        entities = entities.join(again, "identity", "left").withColumn("draw", F.col("draw") + F.coalesce("more", F.lit(0))).drop("more")
        entities = store(entities, "entities")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, which is added or replaced.

    Null and empty texts stay as they are, with 0 replaced.  Equal entities get
    equal surrogates in all rows, repeated rows and rows without a doc_id included.
    """
    found = F.regexp_extract_all("text", F.lit(ANY_ENTITY), F.lit(0))
    marked = docs.withColumn("_found", F.when(F.rlike("text", F.lit(r"[@\d_=:]|" + PATTERNS["name"])), found))
    # Surnames found in a text are replaced where they stand alone in it, too.
    people = F.filter("_found", lambda m: F.rlike(m, F.lit(f"^(?:{PATTERNS['name']})$")))
    surnames = F.array_distinct(F.transform(people, lambda m: F.regexp_extract(m, r"(\S+)$", 1)))
    alone = F.concat(F.lit(ANY_ENTITY + r"|(?<![\p{L}\p{N}])(?:"), F.array_join("_surnames", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    marked = marked.withColumn("_surnames", surnames).withColumn("_pattern", F.when(F.size("_surnames") > 0, alone).otherwise(ANY_ENTITY))
    again = F.when(F.size("_surnames") > 0, F.regexp_extract_all("text", F.col("_pattern"), F.lit(0))).otherwise(F.col("_found"))
    marked = marked.withColumn("_found", again).drop("_surnames")
    text_key = F.xxhash64("text")
    # explode_outer, as Spark would search every text once more to leave out empty arrays before an explode.
    mentions = marked.select(text_key.alias("_key"), F.explode_outer("_found").alias("mention"))
    mentions = store(mentions.where("mention is not null"), "mentions")
    again = store(redrawn_entities(mentions.select("mention").distinct(), key), "redrawn")
    # Surrogates of redrawn entities reach only the texts that mention one.
    affected = (
        mentions.select("_key", F.inline(_entities(F.array("mention"))))
        .select("_key", F.explode(F.array("identity", "given")).alias("identity"))
        .join(broadcast_if_small(again), "identity")
        .groupBy("_key")
        .agg(F.map_from_entries(F.collect_set(F.struct("identity", "draw"))).alias("_draws"))
    )
    if again.isEmpty():
        ready = marked.withColumn("_draws", F.lit(None).cast("map<string,int>"))
    else:
        ready = marked.join(broadcast_if_small(store(affected, "affected")), text_key == F.col("_key"), "left").drop("_key")
    draws = lambda identity: F.coalesce(F.try_element_at("_draws", identity), F.lit(0))
    new = surrogates(_entities(F.col("_found")), key, draws)
    between = F.split("text", F.col("_pattern"))
    pieces = F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit("")))))
    return ready.withColumns(
        {
            "n_replaced": F.coalesce(F.size("_found"), F.lit(0)).cast("long"),
            "text": F.when(F.size("_found") > 0, F.array_join(pieces, "")).otherwise(F.col("text")),
        }
    ).drop("_found", "_draws", "_pattern")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with surrogates for personal data and secrets.

    The key is the session's ``spark.cohortkit.surrogateKey``; without one, a key
    is drawn for this run and forgotten, and other runs give other surrogates.
    """
    key = spark.conf.get("spark.cohortkit.surrogateKey", None) or secrets.token_hex(32)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_entities(docs, key).select("doc_id", "n_replaced", "text")
