"""Replaces personal data by surrogates of the same kind, with DataFrame functions only.

A surrogate follows from a secret key and what it stands for, so the same person, number
or address gets the same one everywhere, however it is written. It keeps the format: digits
stay digits, signs stay in place, names keep their script, letter case and gender. All
distinct entities are checked together: none may share a surrogate with another or get one
that occurs in the texts; those that do are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import stored, table

#: Given names by gender; surrogates for them come from the same list.
WOMEN = """
Jennifer Elizabeth Margaret Patricia Barbara Deborah Kimberly Dorothy Rebecca Katharina Brigitte Ursula Dominique Véronique Guadalupe Pilar Mary Linda
Susan Jessica Sarah Karen Lisa Nancy Betty Sandra Ashley Emily Donna Michelle Carol Amanda Melissa Stephanie Sharon Laura Cynthia Kathleen Amy Angela
Shirley Anna Brenda Pamela Emma Nicole Helen Samantha Katherine Christine Debra Rachel Carolyn Janet Catherine Maria Heather Diane Ruth Julie Olivia
Joyce Virginia Victoria Kelly Lauren Christina Joan Evelyn Judith Megan Andrea Cheryl Hannah Jacqueline Martha Gloria Teresa Ann Anne Sara Madison
Frances Kathryn Janice Jean Abigail Alice Julia Judy Sophia Grace Denise Amber Doris Marilyn Danielle Beverly Isabella Theresa Diana Natalie Brittany
Charlotte Marie Kayla Alexis Lori Jane Lucy Claire Chloe Zoe Eleanor Fiona Heidi Ingrid Monika Petra Sabine Claudia Renate Gisela Helga Birgit Anja
Silke Susanne Martina Nathalie Isabelle Sylvie Françoise Hélène Céline Aurélie Camille Élodie Monique Carmen Josefa Isabel Dolores Francisca Rosario
Lucía Marta Paula Elena Sofía Beatriz Alicia Rocío Fatima Aisha Priya Mei Yuki Olga Natalia Irina Svetlana Ольга Наталья Ирина Светлана Татьяна Елена
Мария Ελένη Μαρία Κατερίνα
""".split()
MEN = """
Michael Robert William Christopher Jonathan Timothy Benjamin Gregory Wolfgang Jürgen Dietrich François Guillaume Jacques Joaquín Álvaro James John
David Richard Joseph Thomas Charles Daniel Matthew Anthony Mark Donald Steven Paul Andrew Joshua Kenneth Kevin Brian George Edward Ronald Jason
Jeffrey Ryan Jacob Gary Nicholas Eric Stephen Larry Justin Scott Brandon Samuel Frank Alexander Raymond Patrick Jack Dennis Jerry Tyler Aaron Jose
Henry Adam Douglas Nathan Peter Zachary Kyle Walter Harold Jeremy Ethan Carl Keith Roger Gerald Christian Terry Sean Arthur Austin Noah Lawrence Jesse
Joe Bryan Billy Jordan Albert Dylan Bruce Willie Gabriel Alan Juan Logan Wayne Ralph Roy Eugene Randy Vincent Russell Louis Philip Bobby Johnny
Bradley Simon Oliver Harry Martin Hans Klaus Stefan Andreas Uwe Bernd Dieter Manfred Helmut Günter Matthias Tobias Sebastian Florian Pierre Michel
Philippe Alain Nicolas Laurent Olivier Étienne Antoine Julien Luc Antonio Manuel Francisco Javier Carlos Miguel Pedro Ángel Luis Pablo Sergio Fernando
Diego Rafael Jorge Alberto Andrés Mohammed Ahmed Ali Omar Raj Wei Hiroshi Ivan Sergei Vladimir Dmitri Александр Сергей Владимир Дмитрий Иван Алексей
Андрей Γιώργος Νίκος Δημήτρης
""".split()
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Mx", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra", "Г-н", "Г-жа", "Κος", "Κα"]

#: Grouped by first letter, which spares most comparisons.
_GIVEN = "|".join(f"{a}(?:{'|'.join(n[1:] for n in WOMEN + MEN if n[0] == a)})" for a in sorted({n[0] for n in WOMEN + MEN}))
_TITLE = "|".join(TITLES)
#: A final 's is not part of a name.
_NAME = r"\p{Lu}(?:\p{L}|['’-](?=\p{L}{2})){1,30}"
#: Any word that may be a name mentioned again.
MENTION = rf"(?<!\p{{L}}){_NAME}(?!\p{{L}})"
#: What counts as personal data; names are matched word by word.
ENTITIES = "|".join([
    r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+",
    r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)",
    r"(?<![\w.-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\w-])",
    r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    r"(?<![\p{L}\p{N}])(?=[a-fA-F]*\d)[0-9a-fA-F]{18,}(?![\p{L}\p{N}])",
    rf"(?<!\p{{L}})(?=\p{{Lu}})(?:(?<=(?<!\p{{L}})(?:{_TITLE})\.? ){_NAME}|(?<=(?<!\p{{L}})(?:{_TITLE})\.? \p{{Lu}}[\p{{L}}'’-]{{1,30}} ){_NAME}|(?:{_GIVEN})(?= {_NAME})(?!\p{{L}})|(?<=(?<!\p{{L}})(?:{_GIVEN}) ){_NAME})",
])
#: Texts without a match of this quick pattern hold none of them.
HINT = rf"[0-9@]|(?=[{''.join(sorted({n[0] for n in TITLES + WOMEN + MEN}))}])(?:(?:{_TITLE})\.?|{_GIVEN}) "
KEY_SETTING = "spark.riskframe.surrogateKey"
#: Letters that may stand for each other.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóú", "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШ", "αειουω", "βγδζθκλμνξπρστφχψ", "ΑΕΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
HEX = "0123456789abcdef"


def kind(entity: Column) -> Column:
    """The kind of an entity found by ``ENTITIES``."""
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "ip")
        .when(entity.rlike(r"^\p{Lu}[\p{L}'’-]*$"), "name")
        .when(entity.rlike(r"^AKIA|^[0-9a-fA-F]{18,}$") & entity.rlike("[A-Za-z]"), "secret")
        .when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn")
        .when(F.length(F.regexp_replace(entity, r"\D", "")) >= 13, "card")
        .otherwise("phone")
    )


def same(entity: Column) -> Column:
    """What is common to all ways of writing an entity."""
    return F.when(kind(entity).isin("phone", "card", "ssn"), F.regexp_replace(entity, r"\D", "")).when(kind(entity) == "ip", entity).otherwise(F.lower(entity))


def draw(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """``entities(entity, kind, same)`` with a ``surrogate`` in each entity's format."""
    seed = F.sha2(F.concat_ws("\u0001", F.lit(key), "kind", "same", F.lit(str(attempt))), 512)

    def number(at: Column) -> Column:
        return F.conv(F.substring("seed", F.pmod(at * 3, F.lit(125)) + 1, F.lit(3)), 16, 10).cast("int")

    def char(at: Column, other: int = 0) -> Column:
        own = F.substring("entity", at, F.lit(1))
        letters = F.get(F.filter("alphabets", lambda a: a.contains(own)), F.lit(0))
        # Signs do not count, so other spellings of a number draw the same digits.
        value = number(F.length(F.regexp_replace(F.substring("entity", F.lit(1), at), r"[^\p{L}\p{N}]", "")) + other)
        return F.coalesce(F.substring(letters, F.pmod(value, F.length(letters)) + 1, F.lit(1)), own)

    hexadecimal = (F.col("kind") == "secret") & ~F.col("entity").startswith("AKIA")
    digits = F.when(F.col("entity") == F.upper("entity"), F.array(F.lit(HEX.upper()))).otherwise(F.array(F.lit(HEX), F.lit("ABCDEF")))
    alphabets = F.when(hexadecimal, digits).otherwise(F.array(*map(F.lit, ALPHABETS)))
    drawn = entities.withColumn("seed", seed).withColumn("alphabets", alphabets)
    drawn = drawn.withColumn("letters", F.array_join(F.transform(F.sequence(F.lit(1), F.length("entity")), lambda at: char(at)), ""))
    # Texts may hold all short names. Each further round then adds letters of the entity's own kind.
    more = F.array_join(F.transform(F.sequence(F.lit(2), F.greatest(F.length("entity"), F.lit(2))), lambda at: char(at, 20)), "")
    more = F.regexp_replace(more, r"[^\p{L}\p{N}]", "")
    # What stays: a number's country, an address's last label, a key's mark, and a name's last letter, which carries gender.
    head = F.when(F.col("kind") == "phone", F.regexp_extract("entity", r"^\+\d{1,3}(?!\d)", 0)).when(F.col("entity").startswith("AKIA"), "AKIA").otherwise("")
    tail = F.when(F.col("kind") == "email", F.regexp_extract("entity", r"\.[^.]*$", 0)).when((F.col("kind") == "name") & (F.length("entity") > 3), F.substring("entity", -1, 1)).otherwise("")
    drawn = drawn.withColumn("head", head).withColumn("tail", tail)
    kept = F.concat("head", F.substring("letters", F.length("head") + 1, F.length("entity") - F.length("head") - F.length("tail")), F.substring(F.repeat(more, max(0, attempt - 3)), 1, max(0, attempt - 3)), "tail")
    # Given names come from their own list. Later rounds join several, so texts that hold the whole list do not use it up.
    names = F.when(F.lower("entity").isin([n.lower() for n in WOMEN]), F.array(*map(F.lit, WOMEN))).when(F.lower("entity").isin([n.lower() for n in MEN]), F.array(*map(F.lit, MEN)))
    parts = [F.element_at(names, F.pmod(number(F.lit(k)), F.size(names)) + 1) for k in range(1 + attempt // 2)]
    given = F.when(names.isNotNull(), F.concat_ws("-", *parts))
    given = F.when(F.col("kind") == "name", F.when(F.col("entity") == F.upper("entity"), F.upper(given)).otherwise(given))
    octets = F.concat_ws(".", *(F.pmod(number(F.lit(k)), F.lit(254)) + 1 for k in range(4)))
    return drawn.withColumn("surrogate", F.when(F.col("kind") == "ip", octets).otherwise(F.coalesce(given, kept))).select("entity", "kind", "same", "surrogate")


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity, surrogate`` for distinct entities; spellings of one thing share their surrogate.

    Rounds go on until no two things share a surrogate and none equals an entity. A later
    round only draws for those that collided, and makes them longer when others found nothing free.
    """
    every = stored(entities.select("entity", kind(F.col("entity")).alias("kind"), same(F.col("entity")).alias("same")).distinct(), "entities")
    taken = every.select("kind", F.col("same").alias("drawn")).distinct()
    open_, done, attempt = every, None, 0
    while True:
        drawn = draw(open_, key, attempt).withColumn("drawn", same(F.col("surrogate")))
        first = drawn.groupBy("kind", "drawn").agg(F.min("same").alias("winner"))
        judged = drawn.join(first, ["kind", "drawn"]).join(taken.withColumn("is_taken", F.lit(True)), ["kind", "drawn"], "left")
        judged = stored(judged.withColumn("good", (F.col("same") == F.col("winner")) & F.col("is_taken").isNull()), "surrogates")
        good = judged.where("good").select("entity", "surrogate")
        done = good if done is None else done.unionByName(good)
        open_ = judged.where("not good").select("entity", "kind", "same")
        if open_.isEmpty():
            return done
        taken = taken.unionByName(judged.where("good").select("kind", "drawn").distinct())
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` for e-mail and IP addresses, phone, card and
    social security numbers, access keys, and names after a title or a common given name.
    A name found once in a text is replaced wherever that text mentions it.

    Texts without any stay as they are, nulls too. All other columns and repeated rows stay.
    """
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).withColumn("text", F.col(f"row.`{text_col}`")).withColumn("key", F.xxhash64("text"))
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ENTITIES), F.lit(0)))
    # A name may be mentioned again in other letter case.
    spelled = F.flatten(F.transform(found, lambda e: F.when(kind(e) == "name", F.array(e, F.upper(e), F.initcap(F.lower(e)))).otherwise(F.array(e))))
    held = stored(own.select("key", F.explode(F.array_distinct(spelled)).alias("entity")).distinct(), "text-entities")
    drawn = surrogates(held.select("entity").distinct(), key)
    # The text's hash only has to bring its surrogates along; others do no harm.
    by_text = held.join(drawn, "entity").groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("drawn"))
    gaps = F.split("text", ENTITIES, -1)

    def mentions(gap: Column) -> Column:
        words = F.regexp_extract_all(gap, F.lit(MENTION), F.lit(0))
        return F.array_join(F.zip_with(F.split(gap, MENTION, -1), words, lambda rest, word: F.concat(rest, F.coalesce(F.element_at("drawn", word), word, F.lit("")))), "")

    pieces = F.zip_with(gaps, found, lambda gap, entity: F.concat(mentions(gap), F.coalesce(F.element_at("drawn", entity), F.lit(""))))
    text = F.when(F.col("drawn").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    joined = own.join(by_text, "key", "left").withColumn("text", text)
    return joined.select(*(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for personal data.

    The key comes from the session setting ``spark.riskframe.surrogateKey``; without one
    the surrogates can be reproduced by anyone.
    """
    return replace_personal_data(table(spark, data_dir, "documents"), spark.conf.get(KEY_SETTING, "riskframe"))
