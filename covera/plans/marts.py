"""Client, policy and agent feature marts for the scoring models.

All marts are one lazy plan over the raw extracts.  Child tables (payments,
claims, covers, instalments) are aggregated per policy before they are joined
to owners or agents: the group scheme holds about a tenth of all postings and
one bank agent sells about a twelfth of all policies, and aggregating first
turns each of those hot keys into a single row before any join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.functions.dates import (AS_OF, as_of_date, completed_years, int_to_date,
                                    month_boundaries)
from covera.functions.keys import key, key_upper
from covera.operators.relational import band, first_by, global_rank, large, latest
from covera.operators.sizing import broadcast_if_small
from covera.plans.ingest import (clean_holders, current_policies, one_per_policy,
                                 premium_collections)
from covera.sources.tables import read_table


class Book:
    """The raw extracts of one folder, with the cleaned views jobs share."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def current(self) -> DataFrame:
        return current_policies(self.raw("policies"))

    def current_one(self) -> DataFrame:
        return one_per_policy(self.current())

    def clients(self) -> DataFrame:
        return clean_holders(self.raw("holders"))

    def premiums(self) -> DataFrame:
        return premium_collections(self.raw("payments"))

    def claims(self) -> DataFrame:
        c = self.raw("claims")
        return (c.select("claim_id", key("policy_id").alias("policy_id"),
                         key_upper("status").alias("status"), "effective", "amount",
                         "fraud_flag")
                .dropDuplicates(["claim_id"]))

    def covers(self) -> DataFrame:
        """Current covers: valid rows, exact repeats once, keys trimmed."""
        c = self.raw("covers").where(F.col("valid") == 1).distinct()
        return c.select(key("policy_id").alias("policy_id"), key("cover_code").alias("cover_code"),
                        "version", "sum_insured", "premium")

    def main_lives(self) -> DataFrame:
        """Main lives ('01'), keys trimmed, all versions."""
        lv = self.raw("lives").where(F.trim("life_no") == "01")
        return lv.select(key("policy_id").alias("policy_id"), key("life_no").alias("life_no"),
                         key("client_id").alias("client_id"), "version", "entry_age",
                         "occupation", "smoking", "bmi")


# --------------------------------------------------------------------------
# shared features
# --------------------------------------------------------------------------

def life_stage(age):
    """Life stage from completed years: child, youth, adult, senior."""
    return (F.when(age < 0, None).when(age <= 14, "child").when(age <= 24, "youth")
            .when(age <= 64, "adult").when(age.isNotNull(), "senior"))


def bmi_band(bmi):
    b = F.when(bmi != 0, bmi)
    return (F.when(b < 18.5, "under").when(b < 25, "normal").when(b < 30, "over")
            .when(b.isNotNull(), "obese"))


def owner_profile(clients: DataFrame, as_of: int = AS_OF) -> DataFrame:
    """sex, marital and life stage per client."""
    return clients.select("client_id", "sex", "marital",
                          life_stage(completed_years(F.col("_birth"), as_of)).alias("life_stage"))


def quarter_counts(current: DataFrame) -> DataFrame:
    """Distinct policies each owner started in calendar quarters 1..4."""
    q = current.select("client_id", "policy_id", F.quarter("start_date").alias("q"))
    return q.groupBy("client_id").agg(*[
        F.count_distinct(F.when(F.col("q") == i, F.col("policy_id"))).alias(f"q{i}")
        for i in range(1, 5)])


def premium_by_policy(premiums: DataFrame) -> DataFrame:
    """Premium collected and number of collections per policy."""
    return premiums.groupBy("policy_id").agg(F.sum("amount").alias("paid"),
                                             F.count(F.lit(1)).alias("n_txn"))


def claims_by_policy(claims: DataFrame) -> DataFrame:
    return claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.sum("amount").alias("claims_amount"),
        F.count_if(F.col("status") == "AL").alias("approved_claims"),
        F.count_if(F.col("status").isin("BT", "CL")).alias("cancelled_claims"),
        F.min("effective").alias("first_claim"))


def covers_by_policy(covers: DataFrame) -> DataFrame:
    return covers.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("n_covers"),
        F.sum("sum_insured").alias("sum_insured"),
        F.sum("premium").alias("premium"))


def _zero(c, dtype="bigint"):
    return F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c)


# --------------------------------------------------------------------------
# payment defaults and engagement
# --------------------------------------------------------------------------

def _month_index(d):
    return F.year(d) * 12 + F.month(d)


def paid_periods(instalments: DataFrame, premiums: DataFrame) -> DataFrame:
    """``(policy_id, period_from)`` of instalments that received a collection.

    A range join ``period_from <= effective < period_to`` on the policy alone
    compares every instalment of a policy with every posting of it, which is
    quadratic for the group scheme.  Each instalment is expanded into the
    calendar months it touches instead (at most 13 for a yearly period) and
    joined on ``(policy_id, month)``; postings are first reduced to distinct
    days.  The range test is then a residual on already matching months.
    """
    days = premiums.select("policy_id", "effective").distinct()
    days = days.withColumn("_d", int_to_date("effective")).where(F.col("_d").isNotNull())
    days = days.withColumn("_m", _month_index(F.col("_d")))
    periods = (instalments
               .withColumn("_lo", int_to_date("period_from"))
               .withColumn("_hi", F.date_sub(int_to_date("period_to"), 1))
               .where(F.col("_lo").isNotNull() & F.col("_hi").isNotNull()
                      & (F.col("_hi") >= F.col("_lo")))
               .select("policy_id", "period_from", "period_to",
                       F.explode(F.sequence(_month_index(F.col("_lo")),
                                            _month_index(F.col("_hi")))).alias("_m")))
    hits = (periods.join(days, ["policy_id", "_m"])
            .where((F.col("effective") >= F.col("period_from"))
                   & (F.col("effective") < F.col("period_to"))))
    return hits.select("policy_id", "period_from").distinct()


def payment_defaults(book: Book, as_of: int = AS_OF) -> DataFrame:
    inst = (book.raw("instalments")
            .select(key("policy_id").alias("policy_id"), "period_from", "period_to", "frequency")
            .where(F.col("period_from") < as_of)
            .dropDuplicates(["policy_id", "period_from"]))
    pol = book.current_one().select("policy_id", "client_id", "product")
    base = inst.join(pol, "policy_id")
    paid = paid_periods(base.select("policy_id", "period_from", "period_to"), book.premiums())
    paid = paid.withColumn("_paid", F.lit(1))
    out = base.join(paid, ["policy_id", "period_from"], "left")
    months = month_boundaries(int_to_date("period_from"), as_of_date(as_of))
    default = F.when(F.col("_paid").isNull(), 1).otherwise(0)
    limit = (F.when(F.col("frequency") == "12", 2).when(F.col("frequency") == "26", 6)
             .when(F.col("frequency") == "01", 12))
    recent = F.when(limit.isNotNull(),
                    F.when((default == 1) & (months <= limit), 1).otherwise(0))
    return out.select(
        "client_id", "policy_id", "product",
        int_to_date("period_from").alias("period_from"),
        int_to_date("period_to").alias("period_to"),
        "frequency",
        default.cast("int").alias("default_payment"),
        recent.cast("int").alias("recent_default"),
        months.alias("months_ago"))


def customer_engagement(book: Book, as_of: int = AS_OF) -> DataFrame:
    pd_rows = payment_defaults(book, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    per_client = pd_rows.groupBy("client_id").agg(
        F.count_distinct("product").alias("n_products"),
        F.count_distinct("policy_id").alias("n_policies"),
        F.coalesce(F.sum("default_payment"), F.lit(0)).cast("bigint").alias("total_defaults"),
        F.coalesce(F.sum("recent_default"), F.lit(0)).cast("bigint").alias("recent_defaults"),
        F.count(F.lit(1)).alias("n_instalments"))
    client_policies = pd_rows.select("client_id", "policy_id").distinct()
    claims = claims_by_policy(book.claims())
    claim_counts = (client_policies.join(claims, "policy_id")
                    .groupBy("client_id").agg(F.sum("approved_claims").alias("approved_claims"),
                                              F.sum("cancelled_claims").alias("cancelled_claims")))
    starts = (client_policies.join(book.current_one().select("policy_id", "start_date"), "policy_id")
              .groupBy("client_id").agg(F.max("start_date").alias("_last"),
                                        F.min("start_date").alias("_first")))
    out = (per_client.join(claim_counts, "client_id", "left").join(starts, "client_id", "left")
           .withColumn("approved_claims", F.coalesce("approved_claims", F.lit(0)).cast("bigint"))
           .withColumn("cancelled_claims", F.coalesce("cancelled_claims", F.lit(0)).cast("bigint"))
           .withColumn("default_rate", F.col("total_defaults").cast("double") / F.col("n_instalments"))
           .withColumn("score", (5 * F.col("n_products") + 4 * F.col("n_policies")
                                 + 3 * F.col("approved_claims") - 3 * F.col("cancelled_claims")
                                 ).cast("double") - 3 * F.col("default_rate"))
           .persist(StorageLevel.MEMORY_AND_DISK))
    ranked = global_rank(out, "score", "_r")
    total = out.agg(F.count(F.lit(1)).alias("_n"))
    ranked = ranked.crossJoin(F.broadcast(total))
    years = (F.lit(as_of // 10000) - F.year("_first")).cast("int")
    return ranked.select(
        "client_id", "n_products", "n_policies", "total_defaults", "recent_defaults",
        "n_instalments", "default_rate", "approved_claims", "cancelled_claims", "score",
        F.when(F.col("_n") <= 1, F.lit(0.0))
         .otherwise(100.0 * (F.col("_r") - 1) / (F.col("_n") - 1)).alias("percent_rank"),
        F.when(F.datediff(as_of_date(as_of), F.col("_last")) <= 1000, 1).otherwise(0)
         .cast("int").alias("recent_purchase"),
        years.alias("years_on_file"),
        (years.cast("double") / F.col("n_policies")).alias("purchase_frequency"))


# --------------------------------------------------------------------------
# churn, profit
# --------------------------------------------------------------------------

def client_premiums(current: DataFrame, premiums: DataFrame) -> DataFrame:
    """Premium collected per owner over all its current policies."""
    owned = current.select("client_id", "policy_id").distinct()
    return (owned.join(large(premium_by_policy(premiums)), "policy_id")
            .groupBy("client_id").agg(F.sum("paid").alias("paid"),
                                      F.sum("n_txn").alias("n_txn")))


def churn_mart(book: Book, as_of: int = AS_OF) -> DataFrame:
    current = book.current()
    clients = book.clients().where("alive")
    lives = book.main_lives()
    owned = current.select("policy_id", "client_id").distinct()
    ages = (owned.join(large(lives.select("policy_id", "client_id", "entry_age")),
                       ["policy_id", "client_id"])
            .groupBy("client_id").agg(F.min("entry_age").alias("entry_age")))
    paid = client_premiums(current, book.premiums())
    status = current.groupBy("client_id").agg(
        F.max(F.when(F.col("status") == "IF", 1).otherwise(0)).alias("_in_force"),
        F.min("start_date").alias("_first"))
    out = (clients.join(large(ages), "client_id").join(large(paid), "client_id")
           .join(large(status), "client_id"))
    age = F.col("entry_age")
    age_band = (F.when(age < 0, None).when(age <= 20, "young age")
                .when(age <= 50, "working age group").when(age <= 60, "old age")
                .when(age.isNotNull(), "retired group"))
    amt = F.col("paid")
    amount_band = (F.when(amt < 0, None).when(amt <= 100000, "low value")
                   .when(amt <= 1000000, "medium value").when(amt.isNotNull(), "high value"))
    elapsed = F.datediff(as_of_date(as_of), F.col("_first"))
    return out.select(
        "client_id", "sex", "marital", "occupation", "region",
        F.col("entry_age").cast("int").alias("entry_age"),
        age_band.alias("entry_age_band"),
        F.col("paid").cast("decimal(27,2)").alias("amount_paid"),
        amount_band.alias("amount_band"),
        (1 - F.col("_in_force")).cast("int").alias("churn"),
        F.when(elapsed < 0, 10).otherwise(elapsed).cast("int").alias("elapsed_days"))


def net_profit(book: Book) -> DataFrame:
    current = book.current()
    persons = book.clients().where(F.col("client_type") == "P").select("client_id")
    paid = client_premiums(current, book.premiums())
    owned = current.select("client_id", "policy_id").distinct()
    claims = (owned.join(large(claims_by_policy(book.claims())), "policy_id")
              .groupBy("client_id").agg(F.sum("claims_amount").alias("claims_paid")))
    out = persons.join(large(paid), "client_id").join(large(claims), "client_id", "left")
    claims_paid = F.coalesce(F.col("claims_paid"), F.lit(0)).cast("decimal(27,2)")
    return out.select("client_id", F.col("paid").cast("decimal(27,2)").alias("premium"),
                      claims_paid.alias("claims_paid"),
                      (F.col("paid") - claims_paid).cast("decimal(28,2)").alias("net_profit"))


# --------------------------------------------------------------------------
# lapse, propensity, agents
# --------------------------------------------------------------------------

def latest_main_life(book: Book) -> DataFrame:
    lives = latest(book.main_lives(), ["policy_id"], "version")
    return first_by(lives, ["policy_id"], ["version", "client_id"])


def latest_frequency(book: Book) -> DataFrame:
    inst = book.raw("instalments").select(key("policy_id").alias("policy_id"),
                                          "period_from", "frequency")
    return first_by(inst, ["policy_id"], ["period_from", "frequency"], descending=True).select(
        "policy_id", "frequency")


def lapse_life_mart(book: Book, as_of: int = AS_OF, with_status: bool = False) -> DataFrame:
    current = book.current()
    rows = one_per_policy(current).where(F.col("line") == "LIFE")
    life = latest_main_life(book).select(
        "policy_id", F.col("entry_age").cast("int").alias("entry_age"),
        F.when(F.upper(F.trim("smoking")) == "Y", 1)
         .when(F.upper(F.trim("smoking")) == "N", 0).alias("smoker"),
        bmi_band(F.col("bmi")).alias("bmi_band"))
    owners = owner_profile(book.clients(), as_of)
    quarters = quarter_counts(current)
    out = (rows.join(large(latest_frequency(book)), "policy_id", "left")
           .join(large(life), "policy_id", "left")
           .join(large(owners), "client_id", "left")
           .join(large(quarters), "client_id", "left"))
    return out.select("policy_id", "product", "frequency", "entry_age", "smoker", "bmi_band",
                      "sex", "marital", "life_stage",
                      *[_zero(f"q{i}") for i in range(1, 5)],
                      F.when(F.col("status") == "LA", 1).otherwise(0).alias("lapsed"),
                      *(["status"] if with_status else []))


def decode_attributes(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Product and status descriptions in English for the policy's company."""
    lookup = (codes.select(key_upper("domain").alias("domain"), key_upper("code").alias("code"),
                           key("language").alias("language"), key("company").alias("company"),
                           F.trim("description").alias("description"))
              .where(F.col("language") == "E").distinct())
    lookup = broadcast_if_small(lookup, 100_000)

    def dom(name, alias):
        return lookup.where(F.col("domain") == name).select(
            F.col("code").alias(f"_{alias}_code"), F.col("company").alias(f"_{alias}_company"),
            F.col("description").alias(f"{alias}_desc"))

    prod, stat = dom("PRODUCT", "product"), dom("STATUS", "status")
    out = current.join(prod, (F.upper(F.trim(current["product"])) == prod["_product_code"])
                       & (current["company"] == prod["_product_company"]), "left")
    out = out.join(stat, (F.upper(F.trim(out["status"])) == stat["_status_code"])
                   & (out["company"] == stat["_status_company"]), "left")
    return out.drop("_product_code", "_product_company", "_status_code", "_status_company")


def lapse_general_mart(book: Book, as_of: int = AS_OF, with_status: bool = False) -> DataFrame:
    rows = one_per_policy(book.current()).where(F.col("line") == "PNC")
    rows = decode_attributes(rows, book.raw("codes"))
    owners = owner_profile(book.clients(), as_of)
    out = (rows.join(large(claims_by_policy(book.claims())), "policy_id", "left")
           .join(large(covers_by_policy(book.covers())), "policy_id", "left")
           .join(large(owners), "client_id", "left"))
    return out.select(
        "policy_id", "product", "product_desc",
        _zero("n_claims"), _zero("approved_claims"),
        _zero("claims_amount", "decimal(27,2)"),
        _zero("n_covers"),
        _zero("sum_insured", "decimal(27,2)"), _zero("premium", "decimal(27,2)"),
        F.datediff(int_to_date("first_claim"), F.col("start_date")).alias("days_to_first_claim"),
        F.datediff(as_of_date(as_of), F.col("start_date")).alias("tenure_days"),
        "sex", "life_stage",
        F.when(F.col("status") == "LA", 1).otherwise(0).alias("lapsed"),
        *(["status"] if with_status else []))


def propensity_mart(book: Book, as_of: int = AS_OF) -> DataFrame:
    current = book.current()
    clients = book.clients()
    owned = current.select("client_id", "policy_id", "product").distinct()
    holdings = owned.groupBy("client_id").agg(
        F.count_distinct("product").alias("n_products"),
        F.count_distinct("policy_id").alias("n_policies"))
    pols = owned.select("client_id", "policy_id").distinct()
    cov = (pols.join(large(covers_by_policy(book.covers())), "policy_id")
           .groupBy("client_id").agg(F.sum("n_covers").alias("n_covers"),
                                     F.sum("premium").alias("premium")))
    clm = (pols.join(large(claims_by_policy(book.claims())), "policy_id")
           .groupBy("client_id").agg(F.sum("n_claims").alias("n_claims"),
                                     F.sum("claims_amount").alias("claims_amount")))
    out = (holdings.join(large(clients.select("client_id")), "client_id")
           .join(large(cov), "client_id", "left").join(large(clm), "client_id", "left")
           .join(large(quarter_counts(current)), "client_id", "left")
           .join(large(owner_profile(clients, as_of)), "client_id", "left"))
    return out.select(
        "client_id", "n_policies", _zero("n_covers"),
        _zero("premium", "decimal(27,2)"), _zero("n_claims"),
        _zero("claims_amount", "decimal(27,2)"),
        *[_zero(f"q{i}") for i in range(1, 5)], "life_stage", "sex", "n_products",
        F.when(F.col("n_products") > 1, 1).otherwise(0).alias("multi_product"))


def agent_churn_mart(book: Book, as_of: int = AS_OF) -> DataFrame:
    agents = book.raw("agents")
    current = book.current()
    sold = current.where(F.col("agent_id").isNotNull()).select("agent_id", "policy_id", "status")
    per_policy = sold.groupBy("agent_id", "policy_id").agg(
        F.max(F.when(F.col("status") == "IF", 1).otherwise(0)).alias("_if"))
    claimed = book.claims().select("policy_id").distinct().withColumn("_claimed", F.lit(1))
    paid = premium_by_policy(book.premiums())
    per_policy = (per_policy.join(claimed, "policy_id", "left")
                  .join(paid.select("policy_id", "paid"), "policy_id", "left"))
    book_stats = per_policy.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("n_policies"),
        F.sum("_if").alias("in_force"),
        F.count(F.col("_claimed")).alias("policies_with_claims"),
        F.sum("paid").alias("premium_collected"))
    commission = (book.raw("commissions").select(key("agent_id").alias("agent_id"), "amount")
                  .groupBy("agent_id").agg(F.sum("amount").alias("commission")))
    holders = book.clients().select(F.col("client_id").alias("_holder"), "_birth")
    a = agents.select(key("agent_id").alias("agent_id"), key("client_id").alias("_holder"),
                      key("agent_type").alias("agent_type"), key("level").alias("level"),
                      key("commission_class").alias("commission_class"),
                      key("pay_method").alias("pay_method"), "appointed", "terminated")
    out = (a.join(book_stats, "agent_id", "left").join(commission, "agent_id", "left")
           .join(holders, "_holder", "left"))
    end = F.when(F.col("terminated") == 99999999, as_of_date(as_of)).otherwise(int_to_date("terminated"))
    return out.select(
        "agent_id", "agent_type", "level", "commission_class", "pay_method",
        _zero("n_policies"), _zero("in_force"), _zero("policies_with_claims"),
        _zero("premium_collected", "decimal(27,2)"), _zero("commission", "decimal(27,2)"),
        completed_years(F.col("_birth"), as_of).alias("age"),
        F.abs(F.datediff(end, int_to_date("appointed"))).alias("tenure_days"),
        F.when(F.col("terminated") != 99999999, 1).otherwise(0).alias("churned"))


def holder_payment_features(book: Book) -> DataFrame:
    from covera.plans.ingest import premium_ledger, policy_owners
    ledger = premium_ledger(book.raw("payments"))
    owners = policy_owners(book.current())
    rows = ledger.join(owners, "policy_id").select(
        "client_id", "policy_id", "effective", F.col("amount").cast("double").alias("amount"))
    daily = (rows.groupBy("client_id", "effective").agg(F.sum("amount").alias("_day"))
             .groupBy("client_id").agg(F.max("_day").alias("F_day_max_sum")))
    per_client = rows.groupBy("client_id").agg(
        F.count("amount").alias("F_amount_count"),
        F.sum("amount").alias("F_amount_sum"),
        F.avg("amount").alias("F_amount_mean"),
        F.min("amount").alias("F_amount_min"),
        F.max("amount").alias("F_amount_max"),
        F.stddev_samp("amount").alias("F_amount_std"),
        F.percentile("amount", 0.5).alias("F_amount_median"),
        F.count_distinct("policy_id").alias("F_policy_nunique"),
        F.count_distinct("effective").alias("F_days_nunique"),
        F.sort_array(F.collect_set(F.date_format("effective", "yyyy-MM"))).alias("F_months"))
    return per_client.join(daily, "client_id").select(
        "client_id", "F_amount_count", "F_amount_sum", "F_amount_mean", "F_amount_min",
        "F_amount_max", "F_amount_std", "F_amount_median", "F_policy_nunique",
        "F_days_nunique", "F_day_max_sum", "F_months")


# --------------------------------------------------------------------------
# lookups and small reports
# --------------------------------------------------------------------------

def geo_enrich_holders(book: Book) -> DataFrame:
    clients = book.clients().select("client_id", "region")
    places = broadcast_if_small(book.raw("places").select(
        key_upper("place").alias("_place"), "province", "latitude", "longitude", "population"),
        1_000_000)
    out = clients.join(places, F.upper(F.trim(clients["region"])) == places["_place"], "left")
    return out.select("client_id", "region", "province", "latitude", "longitude", "population")


def top_products_by_region(book: Book, k: int = 3) -> DataFrame:
    from pyspark.sql import Window
    rows = book.current_one().where(F.col("status") == "IF").select("policy_id", "client_id", "product")
    regions = book.clients().select("client_id", "region")
    counts = (rows.join(regions, "client_id", "left")
              .groupBy("region", "product").agg(F.count_distinct("policy_id").alias("n_policies")))
    w = Window.partitionBy("region").orderBy(F.desc("n_policies"), F.asc("product"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region", F.col("rank").cast("int"), "product", "n_policies"))


def status_value_counts(book: Book) -> DataFrame:
    rows = book.current_one().select("product", "status")
    by_product = rows.groupBy("product", "status").agg(F.count(F.lit(1)).alias("n"))
    totals = rows.groupBy("product").agg(F.count(F.lit(1)).alias("_t"))
    per = (by_product.join(totals, by_product["product"].eqNullSafe(totals["product"]))
           .select(by_product["product"], "status", "n", (F.col("n") / F.col("_t")).alias("share")))
    overall = rows.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    overall = overall.crossJoin(F.broadcast(rows.agg(F.count(F.lit(1)).alias("_t"))))
    overall = overall.select(F.lit("*").alias("product"), "status", "n",
                             (F.col("n") / F.col("_t")).alias("share"))
    return per.unionByName(overall)


# --------------------------------------------------------------------------
# jobs
# --------------------------------------------------------------------------

def _job(fn):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(Book(spark, base_dir))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


payment_defaults_job = _job(payment_defaults)
customer_engagement_job = _job(customer_engagement)
churn_mart_job = _job(churn_mart)
net_profit_job = _job(net_profit)
lapse_life_mart_job = _job(lapse_life_mart)
lapse_general_mart_job = _job(lapse_general_mart)
propensity_mart_job = _job(propensity_mart)
agent_churn_mart_job = _job(agent_churn_mart)
holder_payment_features_job = _job(holder_payment_features)
geo_enrich_holders_job = _job(geo_enrich_holders)
top_products_by_region_job = _job(top_products_by_region)
status_value_counts_job = _job(status_value_counts)


def decode_policy_attributes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    book = Book(spark, base_dir)
    out = decode_attributes(book.current(), book.raw("codes"))
    return out.select("policy_id", "version", "product", "product_desc", "status", "status_desc")
