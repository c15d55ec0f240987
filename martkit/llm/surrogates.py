"""Replacement of personal data and secrets by made-up stand-ins.

Each detected entity is reduced to a canonical form (case and punctuation do
not count), from which a secret key derives its stand-in: the same entity gets
the same one wherever and however it is written, digits stay digits and letters
stay letters. Stand-ins that two entities share, or that are themselves an
entity of the corpus, are drawn again until none is left.

People are found by a title before their name. Given and family names have
stand-ins of their own, of the same gender and script, so "Frau Petra Klein",
"Frau Klein" and "Herr Klein" share a family name afterwards. Where a text names
somebody with a title, it loses the same names without one as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import ascii_lower, stored

WOMEN = r"(?:Mrs\.|Ms\.|Frau|Madame|Señora|Госпожа)"
MEN = r"(?:Mr\.|Herr|Monsieur|Señor|Господин)"
WORD = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++){0,3}"
NAME = f" {WORD}(?: {WORD})?"
#: Names that announce a secret, in any case and also as the end of a longer
#: name: a password may be any word, the others have a digit or are long.
PASSWORD = r"(?:passw(?:or)?d|passphrase|passwd|pwd)"
SECRET = r"(?:token|secret|credentials?|(?:api|access|secret|private|auth|account|encryption|signing)[_ -]?key)"
NO_PROSE = r"(?=[^\s\"']*\d|[^\s\"]{16})"


def _values(name: str, checked: str) -> str:
    """What `name` announces with ':' or '=', in quotes or open."""
    after = r"(?<=(?i:" + name + r")[\"']?\s{0,3}[=:]\s{0,3}"
    return (after + r'")' + checked + r'(?:[^\"\r\n]{6,}(?=\")|[^\s\"]{6,})|'
            + after + r"')" + checked + r"(?:[^'\r\n]{6,}(?=')|[^\s']{6,})|" + after + ")" + checked + r"[^\s\"']{6,}")


ADDRESS = r"\b(?:\d{1,3}\.){3}\d{1,3}\b"
CARD = r"\b\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}\b"
#: Ten digits after the codes that always have them; elsewhere groups up to 15
#: digits in all, where none after a space begins another number's writing.
PHONE = (r"(?:\+(?:[17]|91)(?:[ .-]?\(?\d\)?){10}\b(?!\.\d)|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})"
         rf"(?:(?:[.-]?| (?!{ADDRESS}|{CARD}))\d{{2,4}}){{2}}(?:(?:[.-]?| (?!\d+\.\d|{CARD}))\d{{2,4}}){{0,2}}\b"
         r"(?<!" + r"\d[ .()-]{0,2}" * 15 + r"\d))")
#: Kinds of entity in order: where two begin at one place, the first counts.
KINDS = {
    # Starts only where a run of letters starts and never gives letters back,
    # so that long runs and hosts of very many parts take linear time.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # The first look back is short, so that most places are given up at once.
    "secret": r"(?<=[=:]\s{0,3}[\"']?)(?:" + _values(PASSWORD, "") + "|" + _values(SECRET, NO_PROSE) + ")",
    "cloud_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "phone": PHONE,
    "address": ADDRESS,
    "card": CARD,
    "woman": WOMEN + NAME,
    "man": MEN + NAME,
}
ENTITY = "|".join(KINDS.values())
PERSON = f"(?:{WOMEN}|{MEN}){NAME}"
#: For texts that name people: any word that may be a name is group 1.
ENTITY_OR_WORD = rf"{ENTITY}|(?<![\p{{L}}\p{{M}}'’])({WORD})"
#: Kinds of the single words of a name; a given name has its bearer's gender.
NAMES = ("woman", "man", "family")
GIVEN = {
    ("woman", "latin"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nina", "Sofia"],
    ("man", "latin"): ["Adam", "Daniel", "Felix", "Jonas", "Lukas", "Martin", "Oscar", "Victor"],
    ("woman", "cyrillic"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"],
    ("man", "cyrillic"): ["Антон", "Борис", "Денис", "Иван", "Максим", "Олег", "Павел", "Юрий"],
}
SYLLABLES = {
    "latin": ["ba", "den", "fo", "gar", "hel", "ki", "lan", "mo", "ner", "pa", "ris", "so", "tam", "ul", "ver", "zi"],
    "cyrillic": ["ба", "ден", "фо", "гар", "хел", "ки", "лан", "мо", "нер", "па", "рис", "со", "там", "ул", "вер", "зи"],
}


def kind_of(entity: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        if name != "secret":  # known by what stands before it
            kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return F.coalesce(kind, F.lit("secret"))


def _canonical(entity: Column, kind: Column) -> Column:
    """What makes two writings one entity."""
    digits = F.regexp_replace(entity, r"\D", "")
    return (F.when(kind.isin("phone", "card"), digits).when(kind == "email", ascii_lower(entity))
            .when(kind.isin("word", *NAMES), F.initcap(entity)).otherwise(entity))


def _number(digest: Column, place: int, below: int) -> Column:
    return F.conv(F.substring(digest, place, 6), 16, 10).cast("int") % below


def _name(kind: Column, canonical: Column, digest: Column, attempt: Column) -> Column:
    """A given name for a woman or man, or a family name, in the same script."""
    script = F.when(canonical.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    name = F.lit(None).cast("string")
    for letters, syllables in SYLLABLES.items():
        parts = F.transform(F.sequence(F.lit(0), attempt + 3), lambda i: F.get(
            F.array(*map(F.lit, syllables)), F.conv(F.substring(digest, 8 + i, F.lit(1)), 16, 10).cast("int")))
        name = F.when((kind == "family") & (script == letters), F.initcap(F.array_join(parts, ""))).otherwise(name)
        for gender in ("woman", "man"):
            given = GIVEN[gender, letters]
            longer = F.array_join(F.slice(parts, F.lit(1), attempt), "")
            name = F.when((kind == gender) & (script == letters), F.concat(
                F.array(*map(F.lit, given))[_number(digest, 1, len(given))], longer)).otherwise(name)
    return name


def _stand_in(kind: Column, canonical: Column, digest: Column, attempt: Column) -> Column:
    """A canonical form of the same kind and length, drawn from `digest`.

    Repeated attempts make it longer, so one is always free, even if the
    corpus holds every entity of that length.
    """
    more = F.substring(F.reverse(digest), F.lit(1), (attempt / 2).cast("int"))
    octets = F.concat_ws(".", *[(_number(digest, 1 + 7 * i, 254) + 1).cast("string") for i in range(4)],
                         F.nullif(F.translate(more, "abcdef", "172839"), F.lit("")))
    # Character by character: a digit for a digit, a letter for a letter; what
    # names the kind (key prefix, country code, top-level domain) stays.
    fixed_head = F.when(kind == "cloud_key", 4).when(kind == "phone", 1).otherwise(0)
    tail = F.when(kind == "email", F.length(F.substring_index(canonical, ".", -1)) + 1).otherwise(0)
    noise = F.split(F.repeat(digest, (F.length(canonical) / 128).cast("int") + 1), "")
    drawn = F.zip_with(F.split(canonical, ""), noise, lambda c, h: F.when(
        c.rlike("[0-9]"), F.translate(h, "abcdef", "172839")).when(
        c.rlike("[a-z]"), F.when(kind == "secret", F.translate(h, "0123456789", "abcdefabcd")).otherwise(
            F.translate(h, "0123456789", "ghkmnprstw"))).when(
        c.rlike("[A-Z]"), F.upper(F.translate(h, "0123456789", "GHKMNPRSTW"))).otherwise(c))
    swapped = F.array_join(F.slice(drawn, F.lit(1), F.length(canonical)), "")
    plain = F.concat(F.substring(canonical, F.lit(1), fixed_head),
                     F.substring(swapped, fixed_head + 1, F.length(canonical) - fixed_head - tail),
                     F.substring(canonical, F.length(canonical) - tail + 1, tail))
    return (F.when(kind.isin(*NAMES), _name(kind, canonical, digest, attempt)).when(kind == "address", octets)
            .when(kind == "email", F.concat(F.translate(more, "0123456789", "ghkmnprstw"), plain))
            .when(kind.isin("phone", "card"), F.concat(plain, F.translate(more, "abcdef", "172839")))
            .otherwise(F.concat(plain, more)))


def stand_ins(entities: DataFrame, key: str) -> DataFrame:
    """`(kind, canonical, stand_in)` for the distinct rows of
    `entities(kind, canonical)`, no two alike and none an entity itself."""
    left = stored(entities.select("kind", "canonical").distinct().withColumn("attempt", F.lit(0)))
    taken = left.select(F.col("kind").alias("_kind"), F.col("canonical").alias("_taken"))
    done = None
    while True:
        digest = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "canonical", F.col("attempt").cast("string")), 512)
        drawn = stored(left.withColumn("stand_in", _stand_in(F.col("kind"), F.col("canonical"), digest, F.col("attempt"))))
        first = drawn.groupBy("kind", "stand_in").agg(F.min("canonical").alias("_first"))
        free = first.join(taken, (F.col("kind") == F.col("_kind")) & (F.col("stand_in") == F.col("_taken")), "left_anti")
        good = stored(drawn.join(free, ["kind", "stand_in"]).where(F.col("canonical") == F.col("_first")).select(
            "kind", "canonical", "stand_in"))
        done = good if done is None else done.union(good)
        left = stored(drawn.join(good, ["kind", "canonical"], "left_anti").select(
            "kind", "canonical", (F.col("attempt") + 1).alias("attempt")))
        if left.isEmpty():
            return done
        taken = taken.union(good.select(F.col("kind").alias("_kind"), F.col("stand_in").alias("_taken")))


def _poured(entity: Column, stand_in: Column, kind: Column) -> Column:
    """The digits of `stand_in` in the punctuation of `entity`, any further
    ones at the end."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    done = F.aggregate(F.split(entity, ""), start, lambda done, c: F.when(c.rlike("[0-9]"), F.struct(
        F.concat(done["out"], F.substring(stand_in, done["at"], F.lit(1))).alias("out"), (done["at"] + 1).alias("at"))
    ).otherwise(F.struct(F.concat(done["out"], c).alias("out"), done["at"].alias("at"))))
    poured = F.concat(done["out"], F.substring(stand_in, done["at"], F.length(stand_in)))
    shouted = kind.isin(*NAMES) & (entity == F.upper(entity))
    return F.when(kind.isin("phone", "card"), poured).when(shouted, F.upper(stand_in)).otherwise(stand_in)


def _entities(texts: DataFrame) -> DataFrame:
    """`(text_id, place, part, entity, kind, canonical, people)` of the distinct
    `texts(text)`: a name is one place of several parts, its title first, and
    all else is one part. `kind` is null for what stays as it is; `people` says
    whether the text was searched for names without a title too."""
    text, people = F.col("text"), F.col("text").rlike(PERSON)
    found = F.when(people, F.arrays_zip(
        F.regexp_extract_all(text, F.lit(ENTITY_OR_WORD), 0).alias("entity"),
        F.regexp_extract_all(text, F.lit(ENTITY_OR_WORD), 1).alias("word"))).otherwise(F.transform(
            F.regexp_extract_all(text, F.lit(ENTITY), 0), lambda e: F.struct(e.alias("entity"), F.lit("").alias("word"))))
    # In a step of its own, as it would else be worked out for every place again.
    searched = texts.select(F.sha2("text", 256).alias("text_id"), people.alias("people"), found.alias("all"))
    places = searched.select("text_id", "people", F.posexplode("all").alias("place", "found")).distinct()
    kinds = places.select("text_id", "people", "place", F.col("found.entity").alias("whole"), F.when(
        F.col("found.word") != "", "word").otherwise(kind_of(F.col("found.entity"))).alias("whole_kind"))
    person, size = F.col("whole_kind").isin("woman", "man"), F.size(F.split("whole", " "))
    parts = kinds.select("*", size.alias("size"), F.posexplode(
        F.when(person, F.split("whole", " ")).otherwise(F.array("whole"))).alias("part", "entity"))
    kind = F.when(~person, F.col("whole_kind")).when(F.col("part") == 0, None).when(
        F.col("part") == F.col("size") - 1, "family").otherwise(F.col("whole_kind"))
    parts = parts.select("text_id", "people", "place", "part", "entity", kind.alias("kind"))
    parts = stored(parts.withColumn("canonical", _canonical(F.col("entity"), F.col("kind"))))
    # A word that is a given name anywhere in a text is one throughout it.
    names = parts.where(F.col("kind").isin(*NAMES)).groupBy("text_id", F.col("canonical").alias("name")).agg(
        F.min(F.struct(F.col("kind") == "family", "place", "kind"))["kind"].alias("known"))
    open_name = F.when(F.col("kind").isin("word", "family"), F.col("canonical"))
    return parts.withColumn("name", open_name).join(names, ["text_id", "name"], "left").withColumn(
        "kind", F.when(F.col("name").isNull(), F.col("kind")).otherwise(F.col("known"))).drop("name", "known")


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with every detected entity replaced; adds `n_replaced`.

    A name with its title counts once, a name without one word by word.
    Null texts stay null and, like texts without entities, have 0 replaced.
    Repeated rows and rows without an id all stay; a column that happens to be
    named `n_replaced` is replaced. The same `key` gives the same stand-ins
    for the same corpus.
    """
    base = docs.drop("n_replaced")
    found = stored(_entities(docs.select(F.col(text_col).alias("text"))))
    table = stored(stand_ins(found.where("kind IS NOT NULL"), key))
    written = F.coalesce(_poured(F.col("entity"), F.col("stand_in"), F.col("kind")), "entity").alias("new")
    places = found.join(table, ["kind", "canonical"], "left").groupBy("text_id", "people", "place").agg(
        F.array_sort(F.collect_list(F.struct("part", written))).alias("parts"), F.max(F.col("kind").isNotNull()).alias("hit"))
    new = stored(places.groupBy("text_id", "people").agg(F.count_if("hit").alias("hits"), F.array_sort(F.collect_list(
        F.struct("place", F.array_join("parts.new", " ").alias("new")))).alias("found")))
    rows = base.select(F.struct("*").alias("row"), F.sha2(text_col, 256).alias("own_text"))
    joined = rows.join(new, F.col("own_text") == F.col("text_id"), "left")
    text = F.col("row")[text_col]
    gaps = F.when(F.col("people"), F.split(text, ENTITY_OR_WORD)).otherwise(F.split(text, ENTITY))
    parts = F.arrays_zip(gaps.alias("gap"), F.col("found.new").alias("new"))
    fresh = F.array_join(F.transform(parts, lambda p: F.concat(p["gap"], F.coalesce(p["new"], F.lit("")))), "")
    return joined.select(
        *[F.when(F.col("found").isNull(), F.col("row")[c]).otherwise(fresh).alias(c) if c == text_col
          else F.col("row")[c].alias(c) for c in base.columns],
        F.coalesce("hits", F.lit(0)).cast("long").alias("n_replaced"))
