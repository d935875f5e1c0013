"""Click events: decoding, validation, the per-session fold and funnel expansion.

A session's features after each event follow a small state machine:

==================  ==============  =====================  ========
event               page views      cart value             checkout
==================  ==============  =====================  ========
page_view           + 1             unchanged              unchanged
add_to_cart         max(views, 1)   + price                unchanged
checkout_start,     unchanged       price, if cart <= 0    1
purchase
==================  ==============  =====================  ========

The gap is the time since the previous valid event in arrival order, in
minutes, never negative, 0 for the first. Missing prices count as 0 and a
missing seller as ''.

As long as no price is negative, the fold is made of running sums and of the
session's first events, and runs as JVM window code. A negative price can empty
a cart again, so that any later checkout may set it. From there on, each run of
events is summed up as a small function of the cart (:class:`CartRun`), and such
functions apply one after the other. Batch jobs and the stream share this fold.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsight.functions.temporal import event_time_accepted, parse_event_time
from cartsight.operators.running import running_aggregates
from cartsight.schemas import EVENT_TYPES, EVENT_VALUE_SCHEMA
from cartsight.session import stored

# Arrival offsets per bucket of the skew-safe running scans.
OFFSET_BUCKET = 100_000
# Stands for everything a session did before the messages at hand; real offsets are not negative.
BEFORE_ALL = -1
EVENT_COLUMNS = ["msg_offset", "session_id", "event_type", "event_timestamp", "open_offset"]

# What later steps read of a judged message; the ids are those of the message that opened the session.
JUDGED_COLUMNS = [
    *EVENT_COLUMNS,
    "msg_key",
    "published_at",
    "price",
    "open_customer_id",
    "open_product_id",
    "open_seller_id",
    "valid",
    "reason",
]

FEATURE_OUTPUT = [
    "msg_offset",
    "session_id",
    "customer_id",
    "product_id",
    "seller_id",
    "event_timestamp",
    "session_page_views",
    "session_cart_value",
    "minutes_since_last_event",
    "checkout_started",
]


def decode_events(messages: DataFrame) -> DataFrame:
    """One row per message with the JSON value's event fields (text as sent).

    ``is_json`` is false when the value is not a complete JSON object; its
    fields are then NULL. Unknown fields (such as ``context``) are ignored.
    """
    is_json = F.json_object_keys(F.col("value")).isNotNull()
    parsed = F.from_json(F.col("value"), EVENT_VALUE_SCHEMA)
    return messages.select("msg_offset", "msg_key", "published_at", "value", is_json.alias("is_json")).select(
        "msg_offset",
        "msg_key",
        "published_at",
        "is_json",
        F.when(F.col("is_json"), parsed).alias("_e"),
    ).select(
        "msg_offset",
        "msg_key",
        "published_at",
        "is_json",
        *[F.col(f"_e.{f.name}").alias(f.name) for f in EVENT_VALUE_SCHEMA.fields],
    ).select(
        "msg_offset",
        "msg_key",
        "published_at",
        "is_json",
        "session_id",
        "customer_id",
        "product_id",
        "seller_id",
        "event_type",
        "event_ts",
        "price",
    )


def parse_event_times(decoded: DataFrame) -> DataFrame:
    """Event time acceptance and UTC instant of every decoded row with a time."""
    return decoded.where(F.col("event_ts").isNotNull()).select(
        "msg_offset",
        "event_ts",
        event_time_accepted("event_ts").alias("accepted"),
        F.when(event_time_accepted("event_ts"), parse_event_time("event_ts")).alias(
            "event_timestamp"
        ),
    )


def opens_session() -> Column:
    """A message can open its session when it names session, customer and product."""
    return (
        F.col("is_json")
        & F.col("session_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
    )


def stateless_reason(open_before: Column) -> Column:
    """First rejection reason, given ``event_timestamp`` and whether the session was opened earlier."""
    missing = (
        F.col("session_id").isNull()
        | F.col("event_type").isNull()
        | F.col("event_ts").isNull()
        | ((F.col("customer_id").isNull() | F.col("product_id").isNull()) & ~open_before)
    )
    return (
        F.when(~F.col("is_json"), F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(F.col("event_timestamp").isNull(), F.lit("bad_time"))
        .when(~F.col("event_type").isin(*EVENT_TYPES), F.lit("unknown_type"))
    )


def session_openers(decoded: DataFrame) -> DataFrame:
    """Per session: the opening message's offset and ids (partial aggregation)."""
    return (
        decoded.where(opens_session())
        .groupBy("session_id")
        .agg(
            F.min_by(
                F.struct(
                    F.col("msg_offset").alias("open_offset"),
                    F.col("customer_id").alias("open_customer_id"),
                    F.col("product_id").alias("open_product_id"),
                    F.coalesce(F.col("seller_id"), F.lit("")).alias("open_seller_id"),
                ),
                F.col("msg_offset"),
            ).alias("_o")
        )
        .select("session_id", "_o.*")
    )


def validate_events(decoded: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Each message with ``valid`` and the first rejection ``reason`` (NULL when valid).

    Also carries the opener's ids and the parsed ``event_timestamp`` for the fold.
    Sessions in ``carried`` were opened by earlier messages.
    """
    openers = session_openers(decoded)
    if carried is not None:
        earlier = carried.select(
            "session_id",
            F.lit(BEFORE_ALL).cast("long").alias("open_offset"),
            F.col("customer_id").alias("open_customer_id"),
            F.col("product_id").alias("open_product_id"),
            F.col("seller_id").alias("open_seller_id"),
        )
        openers = openers.join(earlier, "session_id", "left_anti").unionByName(earlier)
    # Both possible verdicts are found before the join, so that it moves only the columns a caller asks for.
    timed = decoded.withColumn("event_timestamp", parse_event_time("event_ts"))
    verdicts = {"_opening": stateless_reason(F.lit(False)), "_following": stateless_reason(F.lit(True))}
    joined = timed.withColumns(verdicts).join(openers, "session_id", "left")
    reason = F.when(F.col("open_offset") < F.col("msg_offset"), F.col("_following")).otherwise(F.col("_opening"))
    return joined.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop(*verdicts)


def _gap_minutes(ts: Column, prev_ts: Column) -> Column:
    micros = F.unix_micros(ts) - F.unix_micros(prev_ts)
    return F.coalesce(F.greatest(micros.cast("double") / F.lit(60_000_000.0), F.lit(0.0)), F.lit(0.0))


def _contributions(validated: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Valid messages with what each adds to its session's running totals."""
    kind = F.col("event_type")
    price = F.coalesce(F.nanvl("price", F.lit(0.0)), F.lit(0.0))
    is_add, is_check = kind == "add_to_cart", kind.isin("checkout_start", "purchase")
    return validated.where("valid").select(
        *EVENT_COLUMNS,
        *keep,
        F.col("open_customer_id").alias("customer_id"),
        F.col("open_product_id").alias("product_id"),
        F.col("open_seller_id").alias("seller_id"),
        (kind == "page_view").cast("long").alias("_view"),
        F.when(is_add, price).otherwise(0.0).alias("_added"),
        is_check.cast("long").alias("_check"),
        price.alias("_price"),
        (~is_check & ~is_add).alias("_keeps_cart"),
        F.when(~is_check, is_add).alias("_starts_with_add"),
    )


def _carried_contributions(carried: DataFrame) -> DataFrame:
    """What earlier messages left behind, as one event before all others of the session."""
    views = F.col("session_page_views").cast("long")
    return carried.where(F.col("event_timestamp").isNotNull()).select(
        F.lit(BEFORE_ALL).cast("long").alias("msg_offset"),
        "session_id",
        F.lit(None).cast("string").alias("event_type"),
        "event_timestamp",
        F.lit(BEFORE_ALL).cast("long").alias("open_offset"),
        "customer_id",
        "product_id",
        "seller_id",
        views.alias("_view"),
        F.col("session_cart_value").alias("_added"),
        F.col("checkout_started").cast("long").alias("_check"),
        F.col("session_cart_value").alias("_price"),
        F.lit(False).alias("_keeps_cart"),
        F.when(views > 0, F.lit(False)).alias("_starts_with_add"),
    )


def folded_events(validated: DataFrame, carried: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Running session features after each valid message, in arrival order.

    ``carried`` holds the newest features of sessions seen before, one row each;
    the fold goes on from there. ``keep`` names further columns of the messages. A hot session is spread over tasks by ranges of
    offsets: counters and the plain cart are running sums. From a session's
    first negative price on, the cart is folded per range (``chained_carts``).
    ``validated`` is read more than once, so give it as a stored table where it is large.
    """
    events = _contributions(validated, keep)
    if carried is not None:
        events = events.unionByName(_carried_contributions(carried), allowMissingColumns=True)
    is_check = F.col("event_type").isin("checkout_start", "purchase")
    priced = F.struct(F.coalesce(is_check, F.lit(False)).alias("by_check"), F.col("_price").alias("price"))
    priced = F.when(~F.col("_keeps_cart") & (F.col("_price") > 0), priced)
    range_of = F.floor(F.col("msg_offset") / F.lit(OFFSET_BUCKET)).cast("long")
    scanned = running_aggregates(
        events,
        keys=["session_id"],
        order_cols=["msg_offset"],
        bucket=range_of,
        sums={
            "_views_before": F.col("_view"),
            "_added_before": F.col("_added"),
            "_checks_before": F.col("_check"),
            "_negative_before": (~F.col("_keeps_cart") & (F.col("_price") < 0)).cast("long"),
        },
        lasts={"_previous": F.col("event_timestamp")},
        firsts={"_first_step": F.col("_starts_with_add"), "_first_priced": priced},
        include_current=False,
    )

    def bonus(first: Column) -> Column:
        """A checkout that comes before anything with a price sets the cart to its own price."""
        return F.when(first["by_check"], first["price"]).otherwise(F.lit(0.0))

    add_first = F.coalesce(F.col("_first_step"), F.col("_starts_with_add"), F.lit(False))
    negative = F.col("_negative_before") + (~F.col("_keeps_cart") & (F.col("_price") < 0)).cast("long")
    rows = scanned.select(
        *EVENT_COLUMNS,
        *keep,
        "customer_id",
        "product_id",
        "seller_id",
        (F.col("_views_before") + F.col("_view") + add_first.cast("long")).cast("int").alias("session_page_views"),
        (F.col("_added_before") + F.col("_added") + bonus(F.coalesce("_first_priced", priced))).alias("session_cart_value"),
        _gap_minutes(F.col("event_timestamp"), F.col("_previous")).alias("minutes_since_last_event"),
        (F.col("_checks_before") + F.col("_check") > 0).cast("int").alias("checkout_started"),
        (F.col("_added_before") + bonus(F.col("_first_priced"))).alias("_cart_before"),
        range_of.alias("_range"),
        "_price",
        (negative > 0).alias("_signed"),
    )
    result = [c for c in rows.columns if not c.startswith("_")]
    # Plain and signed carts both read these rows; the scan runs once.
    rows = stored(rows, "scanned-clicks")
    plain = rows.where(~F.col("_signed")).select(*result)
    signed = chained_carts(rows.where("_signed")).select(*result)
    return plain.unionByName(signed).where(F.col("msg_offset") > BEFORE_ALL)


def next_cart(kind: str | None, price: float, cart: float) -> float:
    """The cart after one event; events without a kind only add."""
    if kind in ("checkout_start", "purchase"):
        return cart if cart > 0 else price
    return cart if kind == "page_view" else cart + price


class CartRun:
    """What a run of events makes of any cart it starts with.

    A cart of at most ``limits[i]`` (the first such i) ends as ``carts[i]``,
    because a checkout finds it empty and sets it; a greater one grows by
    ``shift``. Runs apply one after the other, so a session can be cut anywhere.
    """

    def __init__(self, limits: Iterable[float] = (), carts: Iterable[float] = (), shift: float = 0.0):
        self.limits, self.carts, self.shift = list(limits), list(carts), shift

    def add(self, kind: str | None, price: float) -> None:
        carts = [next_cart(kind, price, cart) for cart in self.carts]
        if kind in ("checkout_start", "purchase"):
            if not self.limits or -self.shift > self.limits[-1]:
                self.limits.append(-self.shift)
                carts.append(price)
        else:
            self.shift = next_cart(kind, price, self.shift)
        # Neighbours with one outcome become one.
        kept = [i for i, cart in enumerate(carts) if i + 1 == len(carts) or carts[i + 1] != cart]
        self.limits, self.carts = [self.limits[i] for i in kept], [carts[i] for i in kept]

    def __call__(self, cart: float) -> float:
        i = bisect_left(self.limits, cart)
        return self.carts[i] if i < len(self.limits) else cart + self.shift


def chained_carts(rows: DataFrame) -> DataFrame:
    """Cart values of sessions from a negative price on, each range of offsets in a task of its own.

    First every range is summed up as a ``CartRun``; these small rows are applied
    in order to find the cart at the start of each range; then the ranges fold.
    """
    keys = ["session_id", "_range"]

    def sum_up(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("msg_offset")
        run = CartRun()
        for kind, price in zip(pdf["event_type"], pdf["_price"], strict=True):
            run.add(kind, price)
        first = pdf.iloc[0]
        return pd.DataFrame(
            [(first["session_id"], first["_range"], first["_cart_before"], run.limits, run.carts, run.shift)],
            columns=[*keys, "cart", "limits", "carts", "shift"],
        )

    def carts_at_start(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_range")
        carts = [pdf["cart"].iloc[0]]
        for limits, carts_set, shift in zip(pdf["limits"], pdf["carts"], pdf["shift"], strict=True):
            carts.append(CartRun(limits, carts_set, shift)(carts[-1]))
        return pdf[keys].assign(_start=carts[:-1])

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("msg_offset")
        cart, carts = pdf["_start"].iloc[0], []
        for kind, price in zip(pdf["event_type"], pdf["_price"], strict=True):
            cart = next_cart(kind, price, cart)
            carts.append(cart)
        return pdf.assign(session_cart_value=carts).drop(columns="_start")

    used = rows.select(*keys, "msg_offset", "event_type", "_price", "_cart_before")
    runs = used.groupBy(*keys).applyInPandas(
        sum_up,
        "session_id string, _range long, cart double, limits array<double>, carts array<double>, shift double",
    )
    starts = runs.groupBy("session_id").applyInPandas(carts_at_start, "session_id string, _range long, _start double")
    return rows.join(starts, keys).select(*rows.columns, "_start").groupBy(*keys).applyInPandas(fold, rows.schema)


def session_features(validated: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """The session features of each valid message, without the message's own fields."""
    return folded_events(validated, carried).select(*FEATURE_OUTPUT)


def session_events(sessions: DataFrame) -> DataFrame:
    """Expand each session row into its funnel events, one second apart.

    ``max(page_views, 1)`` page views, then add_to_cart when the cart value
    is positive, checkout_start when flagged, purchase when labelled.
    """
    views = F.greatest(F.coalesce(F.col("session_page_views"), F.lit(0)), F.lit(1))
    empty = F.array().cast("array<string>")
    kinds = F.concat(
        F.array_repeat(F.lit("page_view"), views),
        F.when(F.coalesce(F.col("session_cart_value"), F.lit(0.0)) > 0, F.array(F.lit("add_to_cart"))).otherwise(empty),
        F.when(F.coalesce(F.col("checkout_started"), F.lit(0)) == 1, F.array(F.lit("checkout_start"))).otherwise(empty),
        F.when(F.coalesce(F.col("purchased_within_session"), F.lit(0)) == 1, F.array(F.lit("purchase"))).otherwise(empty),
    )
    exploded = sessions.select(
        "session_id",
        "customer_id",
        "product_id",
        "seller_id",
        "session_ts",
        F.coalesce(F.col("session_cart_value"), F.lit(0.0)).alias("price"),
        F.posexplode(kinds).alias("event_index", "event_type"),
    )
    at = F.timestamp_add("SECOND", F.col("event_index"), F.col("session_ts"))
    whole = F.unix_micros(at) % 1_000_000 == 0
    text = F.when(whole, F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
        F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )
    return exploded.select(
        "session_id",
        F.col("event_index").cast("int").alias("event_index"),
        "event_type",
        F.concat(text, F.lit("+00:00")).alias("event_ts"),
        "customer_id",
        "product_id",
        "seller_id",
        "price",
    )


def event_messages(events: DataFrame) -> DataFrame:
    """Messages of events: key = session_id, JSON value, per-key position."""
    value = F.to_json(
        F.struct("session_id", "customer_id", "product_id", "seller_id", "price", "event_type", "event_ts")
    )
    return events.select(
        F.col("session_id").alias("key"),
        (F.col("event_index") + 1).cast("long").alias("position"),
        value.alias("value"),
        "event_index",
    )
