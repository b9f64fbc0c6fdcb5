"""What the school learns from its tables and logs: cohorts, visits, sessions and free seats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..sources.forms import CONSULT_ROUTE, REGISTER_ROUTE
from .accounts import admin_requests, judge_tokens
from .reports import fixed_dim
from .traffic import base_path

PAUSE_S = 30 * 60


def course_cohorts(registrations: DataFrame, classes: DataFrame, courses: DataFrame, payments: DataFrame) -> DataFrame:
    """Registrations per UTC month and course, how they ended, and what was paid for them."""
    paid = (payments.filter((F.col("payment_status") == "completed") & F.col("registration_id").isNotNull())
            .groupBy(F.col("registration_id").alias("id")).agg(F.sum("amount").alias("paid")))
    named = classes.select(F.col("id").alias("course_class_id"), F.col("course_id").alias("class_course"))
    status = lambda *names: F.count_if(F.col("admin_status").isin(*names)).cast("long")
    rows = registrations.select("id", "course_id", "course_class_id", "created_at", "admin_status").join(
        named, "course_class_id", "left").join(paid, "id", "left")
    out = rows.groupBy(F.trunc(utc_day(F.col("created_at")), "month").alias("month"), F.coalesce("course_id", "class_course").alias("course_id")).agg(
        F.count("*").alias("registrations"), status("new", "contacted", "in_progress").alias("pending"),
        status("enrolled", "completed").alias("won"), status("rejected").alias("lost"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(20,2)").alias("paid_total"))
    codes = fixed_dim(courses.select(F.col("id").alias("course_id"), "course_code"))
    return out.join(codes, "course_id", "left").select(
        "month", "course_id", "course_code", "registrations", "pending", "won", "lost", "paid_total")


def site_visits(requests: DataFrame) -> DataFrame:
    """Visits of each address: requests with pauses of under 30 minutes, and whether a form was sent.

    Requests are first summed up by minute, so that an address has few rows to put in order.
    """
    path, get = base_path(F.col("path")), F.col("method") == "GET"
    sent = (F.col("method") == "POST") & path.isin(REGISTER_ROUTE, CONSULT_ROUTE) & F.col("status").between(200, 299)
    flags = {"courses_viewed": get & (path == "/api/courses"), "classes_viewed": get & (path == "/api/course-classes"), "form_sent": sent}
    minutes = requests.groupBy("ip", F.expr("unix_seconds(ts) div 60").alias("minute")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("requests"),
        *(F.max(F.coalesce(c, F.lit(False))).alias(n) for n, c in flags.items()))
    w = Window.partitionBy("ip").orderBy("minute")
    pause = F.unix_millis("started_at") - F.unix_millis(F.lag("ended_at").over(w))
    visit = F.sum(F.when(pause >= PAUSE_S * 1000, 1).otherwise(0)).over(w)
    return minutes.withColumn("visit", visit).groupBy("ip", "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests"),
        *(F.max(n).alias(n) for n in flags)).drop("visit")


def staff_sessions(events: DataFrame, requests: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per issued token: its owner, its accepted requests and its logout.

    A request belongs to the latest issue of its token. ``foreign_requests`` came from another
    address than the one that the token was issued to.
    """
    accepted = lambda rows: judge_tokens(rows, events).filter(F.col("verdict") == "accepted")
    used = accepted(admin_requests(requests).select("seq", "token_id", "ts", F.col("ip").alias("from_ip")))
    used = used.groupBy("issue_seq", "from_ip").agg(F.count("*").alias("n"), F.max("ts").alias("last"))
    left = accepted(events.filter(F.col("kind") == "logout").select("seq", "token_id", "ts")).groupBy("issue_seq").agg(
        F.min("ts").alias("logged_out_at"))
    issues = events.filter(F.col("kind") == "token_issue").select(
        F.col("seq").alias("issue_seq"), "token_id", "purpose", "admin_id", "ip", F.col("ts").alias("issued_at"))
    used = used.join(issues.select("issue_seq", "ip"), "issue_seq").groupBy("issue_seq").agg(
        F.sum("n").alias("requests"), F.max("last").alias("last_request_at"), F.count("from_ip").alias("addresses"),
        F.sum(F.when(F.col("from_ip").eqNullSafe(F.col("ip")), 0).otherwise(F.col("n"))).alias("foreign_requests"))
    names = fixed_dim(staff.select(F.col("id").alias("admin_id"), "username"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return issues.join(used, "issue_seq", "left").join(left, "issue_seq", "left").join(names, "admin_id", "left").select(
        "issue_seq", "token_id", "purpose", "admin_id", "username", "ip", "issued_at", "logged_out_at", count("requests"),
        "last_request_at", count("addresses"), count("foreign_requests"))


def fill_open_classes(registrations: DataFrame, customers: DataFrame, classes: DataFrame) -> DataFrame:
    """The queue of each course, and the open class that gives each applicant a seat.

    Places in the queue are counted by day and added up over the days, so that a popular course is
    spread over several tasks. Every free seat is a row and meets its applicant by equal number.
    """
    waiting = registrations.filter(
        (F.col("registration_type") == "register") & F.col("admin_status").isin("new", "contacted", "in_progress")
        & F.col("course_id").isNotNull() & F.col("course_class_id").isNull()).join(
        customers.select(F.col("id").alias("customer_id")).distinct(), "customer_id", "left_semi")
    first = waiting.groupBy("course_id", "customer_id").agg(F.min(F.struct("created_at", "id")).alias("f")).select(
        "course_id", "customer_id", F.col("f.id").alias("registration_id"), "f.created_at", utc_day(F.col("f.created_at")).alias("day"))
    days = first.groupBy("course_id", "day").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("course_id").orderBy("day")) - F.col("n")
    in_day = F.row_number().over(Window.partitionBy("course_id", "day").orderBy("created_at", "registration_id"))
    queue = first.withColumn("k", in_day).join(days.withColumn("before", before), ["course_id", "day"]).withColumn(
        "position", F.col("before") + F.col("k"))
    seats = classes.filter((F.col("status") == "open") & (F.col("capacity") > F.col("enrolled"))).select(
        "course_id", "id", "start_date", (F.col("capacity") - F.col("enrolled")).alias("free"))
    last = F.sum("free").over(Window.partitionBy("course_id").orderBy(F.asc_nulls_last("start_date"), "id").rowsBetween(
        Window.unboundedPreceding, 0))
    seats = seats.withColumn("last", last).select("course_id", F.col("id").alias("course_class_id"), F.explode(
        F.sequence(F.col("last") - F.col("free") + 1, F.col("last"))).alias("position"))
    return queue.join(seats, ["course_id", "position"], "left").select(
        "registration_id", "customer_id", "course_id", "position", "course_class_id")


def daily_intake_funnel(receipts: DataFrame, new_customers: DataFrame) -> DataFrame:
    """Posts per UTC day, and what they added. ``new_customers`` are the rows that the intake added."""
    stored = lambda route: F.count_if((F.col("status") == 200) & (F.col("route") == route)).cast("long")
    posts = receipts.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("posts"), F.count_if(F.col("status") == 200).cast("long").alias("accepted"),
        stored(REGISTER_ROUTE).alias("registrations"), stored(CONSULT_ROUTE).alias("consultations"))
    people = new_customers.groupBy(utc_day(F.col("created_at")).alias("day")).agg(F.count("*").alias("new_customers"))
    return posts.join(people, "day", "left").select(
        "day", "posts", "accepted", F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"), "registrations", "consultations")


def fee_balances(customers: DataFrame, registrations: DataFrame, course_classes: DataFrame, courses: DataFrame, payments: DataFrame) -> DataFrame:
    """What each customer owes: fees of the courses taken up, less completed payments.

    A payment counts for the customer of the registration that it names, else for its own. Customers
    with neither fees nor payments are left out.
    """
    money = "decimal(20,2)"
    taken = registrations.filter("registration_type = 'register' and admin_status in ('enrolled', 'completed')")
    classes = course_classes.select(F.col("id").alias("course_class_id"), F.col("course_id").alias("class_course"))
    prices = courses.select(F.col("id").alias("course"), "price")
    billed = (taken.join(classes, "course_class_id", "left").withColumn("course", F.coalesce("course_id", "class_course")).join(prices, "course", "left")
              .groupBy("customer_id").agg(F.count("*").alias("billed"), F.count_if(F.col("price").isNull()).alias("unpriced"), F.sum("price").alias("due")))
    named = registrations.select(F.col("id").alias("registration_id"), F.col("customer_id").alias("payer"))
    paid = (payments.filter("payment_status = 'completed'").join(named, "registration_id", "left")
            .groupBy(F.coalesce("payer", "customer_id").alias("customer_id")).agg(F.sum("amount").alias("paid")))
    sums = billed.join(paid, "customer_id", "full").fillna(0, ["billed", "unpriced"]).withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast(money) for c in ("due", "paid")})
    return customers.select(F.col("id").alias("customer_id"), "full_name", "phone").join(sums, "customer_id").withColumn(
        "balance", (F.col("due") - F.col("paid")).cast(money))


def guessed_logins(logins: DataFrame, least: int = 5) -> DataFrame:
    """Successful logins after at least ``least`` wrong passwords on the account since its last success.

    ``logins`` are labelled attempts (see ``accounts.login_outcomes``). Few accounts can have most of the
    attempts, so successes are counted by day first, and then within each day.
    """
    tries = logins.filter(F.col("outcome").isin("wrong_pw", "success")).select(
        "seq", "ts", "admin_id", "ip", (F.col("outcome") == "success").alias("ok"), F.to_date("ts").alias("day"))
    earlier = Window.partitionBy("admin_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = tries.groupBy("admin_id", "day").agg(F.count_if("ok").alias("n")).select("admin_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("admin_id", "day").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    tries = tries.withColumn("today", F.coalesce(F.count_if("ok").over(so_far), F.lit(0))).join(days, ["admin_id", "day"])
    tries = tries.withColumn("run", F.col("before") + F.col("today"))
    by_address = tries.filter("not ok").groupBy("admin_id", "run", "ip").agg(F.count("*").alias("n"), F.min("ts").alias("first"))
    runs = by_address.groupBy("admin_id", "run").agg(F.sum("n").alias("failures"), F.min("first").alias("first_failure_at"),
                                                     F.count("ip").alias("failing_addresses")).filter(F.col("failures") >= least)
    wins = tries.filter("ok")
    seen = wins.groupBy("admin_id", "ip").agg(F.min(F.struct("ts", "seq")).alias("first_win"))
    return (wins.join(runs, ["admin_id", "run"]).join(by_address.select("admin_id", "run", "ip", "n"), ["admin_id", "run", "ip"], "left")
            .join(seen, ["admin_id", "ip"]).select(
                "seq", "ts", "admin_id", "ip", "failures", "first_failure_at", "failing_addresses",
                F.col("n").isNotNull().alias("from_failing_address"), (F.col("first_win") < F.struct("ts", "seq")).alias("known_address")))
