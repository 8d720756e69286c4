"""Replace personal data and secrets in texts by surrogates of the same kind.

Detected are e-mail addresses, IPv4 addresses, phone numbers, payment card
and social security numbers, IBANs, long hexadecimal secrets and titled
personal names.  A surrogate is derived from a secret key and the entity, so
every mention of an entity in the corpus gets the same one.  It keeps the
mention's format: digits stay digits, letters stay letters of their script,
separators and country codes stay, a name keeps its title, gender and script.

Numbers are the same entity however their digits are grouped.  First names and
surnames are entities of their own, so a person keeps the surname where the
first name is left out.

All distinct entities of the corpus are assigned together.  A candidate that
equals another entity's surrogate or a real entity is drawn again, so
different entities stay different and no surrogate names a real one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitscope.session import checkpoint_root

# Capitals of short titles need a dot: 'MS' alone is mostly something else.
MALE = r"(?:Mr|M(?=\.)|Herr|Monsieur|Señor|Sr|Господин|HERR|MONSIEUR|SEÑOR|ГОСПОДИН|(?:MR|SR)(?=\.))"
FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra|Госпожа|FRAU|MADAME|SEÑORA|ГОСПОЖА|(?:MRS|MS|MISS|MME|MLLE|SRA)(?=\.))"
GAP = r"[ \xA0]"
# Groups that may repeat without end are possessive, since the engine would else need stack for each repetition.
TITLE = rf"(?:{MALE}|{FEMALE})\.?[\s\xA0](?:(?:Dr|Prof|DR|PROF)\b\.?{GAP})*+"
# What may stand before each word of a name: initials, and particles of surnames.
BEFORE = rf"(?:(?:\p{{Lu}}\.(?:-?\p{{Lu}}\.)*+|von|van|vom|zu|zur|der|den|ter|de|del|della|di|da|dos|du|la|le|el|al|bin){GAP})*+"
WORD = r"(?:\p{L}['’])?\p{Lu}[\p{L}\p{M}]++(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+"
# Parts of a host that another part follows, however many; the last part has letters only.
HOST = r"(?:[A-Za-z0-9-]++\.(?=[A-Za-z0-9-]++\.[A-Za-z0-9-]|[A-Za-z]{2}))++[A-Za-z]{2,}|(?:[A-Za-z0-9-]+\.){1,20}[A-Za-z]{2,}"
DATE = r"\d\d[./ -]\d\d[./ -](?:19|20)\d\d(?!\d)|\d\d[./-]\d\d[./-]\d\d(?![./-]?\d)"
# Tried from left to right where a word or number begins.
PATTERNS = {
    # tried once in a row of characters that may stand before the @
    "email": r"(?<![\p{L}\p{N}][._%+-]{1,9})[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@(?:" + HOST + ")",
    "secret": r"[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    # three, three and four digits, as in North America
    "grouped phone": r"(?<!\d[.,/-])(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?\d{3}[ .-]?|\d{3}[ .-]\d{3}[ .-])\d{4}(?![.-]?\d)",
    "card": r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)",
    "ssn": r"(?<!\d-)\d{3}-\d{2}-\d{4}(?![\d-])",
    "international phone": r"(?:\+\d|(?<!\d[.,/-])00[1-9])(?:[ ./()-]{0,3}\d){6,15}(?!\d)",
    # with the zero that is dialled before an area code
    "national phone": rf"(?<!\d[.,/-])(?!{DATE})(?:0[1-9](?:(?: / |[ ./-])?\d){{7,12}}|\(0\d{{1,4}}\)(?:(?: / |[ ./-])?\d){{5,10}})(?!\d)",
    "name": rf"{TITLE}{BEFORE}{WORD}(?:{GAP}{BEFORE}{WORD})*+",
}
# A word of a name with all that stands before it; the first of them begins with the title.
NAME_START = rf"(?:^{TITLE}|{GAP}){BEFORE}"
# Digits and letters of a number; a bracketed zero belongs to its format.
SIGN = r"[0-9A-Za-z](?<!\(0(?=\)))"
IP = r"^(?:\d{1,3}\.){3}\d{1,3}$"
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PATTERNS.values())})"

LATIN, CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"
CAPITALS = [LATIN.upper(), CYRILLIC.upper(), "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝČŁŚŠŻŽ"]
FIRST_NAMES = {
    ("male", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul"],
    ("female", "latin"): ["Alma", "Clara", "Diana", "Emma", "Flora", "Greta", "Irene", "Julia", "Laura", "Nora", "Olivia", "Sara"],
    ("male", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Олег", "Павел"],
    ("female", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
}
SYLLABLES = {"latin": ["bar", "cor", "del", "fan", "gar", "hol", "kel", "lin", "mar", "nor", "per", "ros", "sil", "tam", "ver", "wen"],
             "cyrillic": ["бар", "вол", "гор", "дан", "кор", "лин", "мар", "нов", "пет", "рос", "сол", "тих"]}
ATTEMPTS = 50


def _pick(seed: Column, salt: Column | int, choices: str | list[str]) -> Column:
    """One of the characters or strings, drawn by the seed."""
    at = F.pmod(F.xxhash64(seed, F.lit(salt) if isinstance(salt, int) else salt), F.lit(len(choices))).cast("int") + 1
    return F.substr(F.lit(choices), at, F.lit(1)) if isinstance(choices, str) else \
        F.element_at(F.array(*map(F.lit, choices)), at)


def _scrambled(entity: Column, seed: Column, digits: str = "0123456789", letters: str = LATIN) -> Column:
    """`entity` with each digit and letter drawn anew; other characters stay."""
    return F.array_join(F.transform(F.split(entity, ""), lambda c, i:
        F.when(c.rlike("^[0-9]"), _pick(seed, i, digits))
        .when(c.rlike(r"^\p{IsCyrillic}"), _pick(seed, i, CYRILLIC))
        .when(c.rlike(r"^\p{L}"), _pick(seed, i, letters)).otherwise(c)), "")


def _kept_start(entity: Column, pattern: str, seed: Column) -> Column:
    head = F.regexp_extract(entity, pattern, 0)
    return F.concat(head, _scrambled(F.substr(entity, F.length(head) + 1), seed))


def _name(entity: Column, seed: Column, attempt: int) -> Column:
    """A first name of the same gender or a surname, in the same script; more attempts make longer ones."""
    choice = F.when(F.lit(False), F.lit(""))
    for script, syllables in SYLLABLES.items():
        fits = entity.rlike(r"\p{IsCyrillic}") if script == "cyrillic" else ~entity.rlike(r"\p{IsCyrillic}")
        family = [_pick(seed, k + 1, syllables) for k in range(3 + attempt)]
        choice = choice.when(fits & entity.startswith("family "), F.concat(F.lit("family "), *family))
        for gender in ("male", "female"):
            given = [_pick(seed, k, FIRST_NAMES[gender, script]) for k in range(1 + attempt)]
            choice = choice.when(fits & entity.startswith(f"{gender} "), F.concat_ws(" ", F.lit(gender), *given))
    return F.lower(choice)


def _entity(mention: Column) -> Column:
    """What a mention other than a name stands for, whatever its format."""
    signs = F.lower(F.regexp_replace(mention, r"\(0\)|[^0-9A-Za-z]", ""))
    return F.when(mention.contains("@") | mention.rlike(IP), F.lower(mention)) \
        .when(mention.startswith("+"), F.concat(F.lit("+"), signs)) \
        .when(signs.rlike(r"^00[1-9]\d{6,15}$"), F.concat(F.lit("+"), F.substr(signs, F.lit(3)))) \
        .when(signs.rlike(r"^1\d{10}$"), F.concat(F.lit("+"), signs)) \
        .when(signs.rlike(r"^[1-9]\d{9}$"), F.concat(F.lit("+1"), signs)).otherwise(signs)


def _parts(mention: Column) -> Column:
    """The pieces of a mention with an entity each: words of a name, or the whole of anything else.

    A piece is `kept`, which stays but for initials, and `said`, which stands for `entity`.
    """
    gender = F.when(mention.rlike(rf"^{MALE}[.\s\xA0]"), F.lit("male ")).otherwise(F.lit("female "))
    words = F.regexp_extract_all(mention, F.lit(NAME_START + WORD), F.lit(0))

    def word(part, at):
        kept = F.regexp_extract(part, f"^{NAME_START}", 0)
        said = F.substr(part, F.length(kept) + 1)
        first = (at == 0) & (F.size(words) > 1) & kept.rlike(f"^{TITLE}$")
        return F.struct(kept.alias("kept"), said.alias("said"),
                        F.concat(F.when(first, gender).otherwise(F.lit("family ")), F.lower(said)).alias("entity"))

    other = F.struct(F.lit("").alias("kept"), mention.alias("said"), _entity(mention).alias("entity"))
    return F.when(mention.rlike(f"^{TITLE}"), F.transform(words, word)).otherwise(F.array(other))


def _written(kept: Column, said: Column, entity: Column, made: Column, key: str) -> Column:
    """The surrogate `made` in the format of the piece that it replaces."""
    # initials move along the alphabet, so that different ones stay different
    step = int(hashlib.sha256(key.encode()).hexdigest(), 16)
    moved = "".join(a[1 + step % (len(a) - 1):] + a[:1 + step % (len(a) - 1)] for a in CAPITALS)
    title = F.regexp_extract(kept, f"^(?:{TITLE})?", 0)
    before = F.concat(title, F.translate(F.substr(kept, F.length(title) + 1), "".join(CAPITALS), moved))
    name = F.initcap(F.regexp_replace(made, "^[a-z]+ ", ""))
    # a number may be written without its country code or with zeros before it
    around = F.split(said, SIGN, -1)
    signs = F.right(F.concat(F.lit("00"), F.ltrim(made, F.lit("+"))), F.size(around) - 1)
    number = F.array_join(F.zip_with(around, F.split(signs, ""), lambda a, b: F.concat(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))), "")
    # keys and codes keep the case of each place
    cased = F.array_join(F.zip_with(F.split(said, ""), F.split(number, ""), lambda a, b: F.when(a.rlike("[A-Z]"), F.upper(b)).otherwise(b)), "")
    text = F.when(entity.contains(" "), name).when(entity.rlike(r"[@.]"), made).otherwise(F.when(said.rlike("[A-Z]"), cased).otherwise(number))
    return F.concat(before, F.when(said == F.upper(said), F.upper(text)).otherwise(text))


def surrogate(entity: Column, key: str, attempt: int = 0) -> Column:
    """Candidate for an entity as `_parts` gives it; another attempt gives another candidate."""
    drawn = F.sha2(F.concat_ws("\n", F.lit(key), F.lit(str(attempt)), entity), 256)
    # as a lambda's variable, the seed is worked out once and not for every character
    return F.get(F.transform(F.array(drawn), lambda seed: _candidate(entity, seed, attempt)), 0)


def _candidate(entity: Column, seed: Column, attempt: int) -> Column:
    octets = [F.pmod(F.xxhash64(seed, F.lit(k)), F.lit(254)) + 1 for k in range(4)]
    top_level = F.regexp_extract(entity, r"\.[a-z]+$", 0)
    return F.when(entity.contains("@"), F.concat(
        _scrambled(F.substr(entity, F.lit(1), F.length(entity) - F.length(top_level)), seed), top_level)) \
        .when(entity.rlike(r"^[0-9a-f]{32,}$"), _scrambled(entity, seed, letters="abcdef")) \
        .when(entity.rlike(IP), F.concat_ws(".", *octets)) \
        .when(entity.rlike(r"^\+"), _kept_start(entity, COUNTRY, seed)) \
        .when(entity.rlike(r"^\d"), _kept_start(entity, r"^\d", seed)) \
        .when(entity.rlike(r"^[a-z]{2}\d{2}"), _kept_start(entity, r"^[a-z]{2}", seed)) \
        .otherwise(F.coalesce(_name(entity, seed, attempt), _scrambled(entity, seed)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Distinct `entity` strings with their `surrogate`, all different and none a given entity."""
    checkpoint_root(entities.sparkSession)
    waiting = real = entities.select("entity").distinct().checkpoint()
    done = None
    for attempt in range(ATTEMPTS):
        drawn = waiting.select("entity", surrogate(F.col("entity"), key, attempt).alias("surrogate"))
        free = drawn.groupBy("surrogate").agg(F.min("entity").alias("entity")) \
            .join(real.select(F.col("entity").alias("surrogate")), "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        won = free.select("entity", "surrogate").checkpoint()
        done = won if done is None else done.unionByName(won)
        waiting = waiting.join(won.select("entity"), "entity", "left_anti").checkpoint()
        if waiting.isEmpty():
            return done
    raise RuntimeError(f"some entities still have no surrogate of their own after {ATTEMPTS} attempts")


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`docs` with surrogates in its text column; other columns and texts without entities stay as they are.

    Null and empty texts stay.  `key` is the secret that the surrogates depend
    on: the same key gives the same surrogates for the same corpus.
    """
    columns = [F.col(c) for c in docs.columns]
    body = F.coalesce(F.col(text), F.lit(""))
    has = body.rlike(ANY)
    row = F.struct(*columns).alias("row")
    # the pieces between entities, and the entities: one piece more than entities
    found = docs.where(has).select(row, F.regexp_extract_all(body, F.lit(ANY), F.lit(0)).alias("entities")) \
        .withColumn("list", F.sha2(F.to_json("entities"), 256))
    lists = found.select("list", "entities").groupBy("list").agg(F.first("entities").alias("entities"))
    mentions = lists.select("list", F.posexplode("entities").alias("at", "mention"))
    parts = mentions.select("list", "at", F.posexplode(_parts(F.col("mention"))).alias("nth", "part")) \
        .select("list", "at", "nth", "part.*")
    assigned = assign_surrogates(parts, key)
    written = _written(*map(F.col, ("kept", "said", "entity", "surrogate")), key)
    # a null character, which no mention has, begins each mention
    marked = F.concat(F.when(F.col("nth") == 0, F.lit("\0")).otherwise(F.lit("")), written)
    replaced = parts.join(assigned, "entity").groupBy("list") \
        .agg(F.sort_array(F.collect_list(F.struct("at", "nth", marked.alias("s"))))["s"].alias("s")) \
        .select("list", F.split(F.substr(F.array_join("s", ""), F.lit(2)), "\0", -1).alias("surrogates"))
    pieces = F.split(F.col("row")[text], ANY, -1)
    whole = F.array_join(F.zip_with(pieces, F.col("surrogates"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = found.drop("entities").join(replaced, "list").select(
        *[whole.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
    return docs.where(~has).unionByName(changed)
