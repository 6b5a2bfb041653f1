"""Records that probably belong to one person: same name but for a slip, and a shared contact.

Two records match when their names agree after leaving out at most one letter of
each, and they share an email address, a phone number or a postal address. Members
of a family share contacts but not names, and namesakes share no contact, so
neither match. Everyone reachable over matches is one person.

Each record is listed under every contact joined with every spelling of its name
that lacks one letter. Records under one entry are linked to the smallest id
there, so the work grows with the records and not with the pairs among them, and
no link is lost when thousands share one entry. Nearly all entries hold a single
record. Short hashes of the entries tell which records share one, and only these
records are listed in full.

Names over ``LONGEST_NAME`` letters match only if equal. A record without a name,
or without any usable contact, matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.expressions import full_name
from orderlake.operators.graph import connected_components
from orderlake.operators.latest import newest_per_key
from orderlake.session import saved
from orderlake.sources import tables

LONGEST_NAME = 60
PHONE_DIGITS = 7  # without the area code, which people often leave out


def name_letters(name: Column) -> Column:
    """The letters of a name in lower case, or NULL if it has none."""
    return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}]", ""), F.lit(""))


def name_spellings(letters: Column) -> Column:
    """The name itself and all its spellings with one letter left out."""
    size = F.length(letters)
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(
        F.substring(letters, F.lit(1), i - 1), F.substring(letters, i + 1, size)))
    return F.when(size.between(3, LONGEST_NAME), F.array_distinct(F.array_append(shorter, letters))
                  ).otherwise(F.array(letters))


def contacts(email: Column, phone: Column, street: Column, zip_code: Column) -> Column:
    """An array of (kind, value) with the usable contacts in one form."""
    mailbox = F.lower(F.trim(email))
    digits = F.regexp_replace(phone, "[^0-9]", "")
    address = F.concat_ws(" ", F.regexp_replace(F.lower(F.trim(street)), r"\s+", " "),
                          F.lpad(F.trim(zip_code), 5, "0"))
    found = F.array(
        F.struct(F.lit("email").alias("kind"), F.when(mailbox.contains("@"), mailbox).alias("value")),
        F.struct(F.lit("phone").alias("kind"),
                 F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))).alias("value")),
        F.struct(F.lit("address").alias("kind"),
                 F.when((F.trim(street) != "") & (F.trim(zip_code) != ""), address).alias("value")))
    return F.filter(found, lambda c: c["value"].isNotNull())


def listed_names(records: DataFrame) -> DataFrame:
    """(record_id, kind, value, spelling): each record under its contacts and the spellings of its name."""
    return (records.select(
        "record_id", name_letters(F.col("full_name")).alias("name"),
        F.explode(contacts(F.col("email"), F.col("phone"), F.col("street"), F.col("zip"))).alias("contact"))
        .where("name is not null")
        .select("record_id", "contact.*", F.explode(name_spellings(F.col("name"))).alias("spelling")))


def with_company(records: DataFrame) -> DataFrame:
    """The records that share an entry with another, and a few whose entries only have equal hashes."""
    hashes = listed_names(records).select("record_id", F.xxhash64("kind", "value", "spelling").alias("entry"))
    shared = (hashes.withColumn("records", F.count("*").over(Window.partitionBy("entry")))
              .where("records > 1").select("record_id").distinct())
    return records.join(shared, "record_id", "left_semi")


def same_people(records: DataFrame) -> DataFrame:
    """Group the records of people who have several.

    ``records`` holds record_id (unique), full_name, email, phone, street and zip.
    Returns (person_id, record_id, records, matched_on) for each record that matches
    another: the person's smallest record id, the number of the person's records,
    and the kinds of contact that the record shares with a match.
    """
    listed = listed_names(saved(with_company(records)))
    shared = (listed.groupBy("kind", "value", "spelling")
              .agg(F.min("record_id").alias("first_id"), F.max("record_id").alias("last_id"))
              .where("first_id < last_id").drop("last_id"))
    matches = saved(listed.join(shared, ["kind", "value", "spelling"])
                    .select("record_id", "first_id", "kind").distinct())
    people = connected_components(matches, "record_id", "first_id")
    sizes = people.groupBy("component").agg(F.count("*").alias("records"))
    kinds = matches.groupBy("record_id").agg(F.sort_array(F.collect_set("kind")).alias("matched_on"))
    return (people.join(sizes, "component").join(kinds, people["node"] == kinds["record_id"])
            .select(F.col("component").alias("person_id"), "record_id", "records", "matched_on"))


def customer_records(customers: DataFrame) -> DataFrame:
    """The newest document of each customer id as a record to match."""
    newest = newest_per_key(customers, "customer_id", "_id", [
        "_id", "first_name", "last_name", "email", "phone", "address_street", "address_zip"])
    return newest.select(F.col("customer_id").alias("record_id"),
                         full_name("first_name", "last_name").alias("full_name"), "email", "phone",
                         F.col("address_street").alias("street"), F.col("address_zip").alias("zip"))


def customer_duplicate_matching_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that probably belong to one person."""
    return same_people(customer_records(tables.customer_docs(spark, folder))).select(
        "person_id", F.col("record_id").alias("customer_id"), "records", "matched_on")


def shop_customer_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shop customers who signed up again."""
    records = tables.shop_customers(spark, folder).withColumnRenamed("shop_customer_id", "record_id")
    return same_people(records).select(
        "person_id", F.col("record_id").alias("shop_customer_id"), "records", "matched_on")
