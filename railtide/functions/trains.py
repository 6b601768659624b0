"""Train attributes derived from the train number and timetable."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seats per class in one unit; a train's composition is its number of coupled units.
SEATS_PER_UNIT = {"Economy": 304, "Business": 113}

# Departures at or before this time precede nightly maintenance, so they belong to the previous operating day.
SERVICE_DAY_END = "05:00"


def pad_train_number(train_number: str = "train_number") -> Column:
    """Left-pad a train number with zeros to five characters, truncating longer values on the right."""
    return F.lpad(train_number, 5, "0")


def line_segment(train_number: str = "train_number") -> Column:
    """Extract the line segment code from the first two characters of a train number."""
    return F.substring(train_number, 1, 2)


def route_id(corridor_digit: Column, direction_digit: Column) -> Column:
    """Encode a corridor and direction as one ID. The direction is the parity of ``direction_digit``."""
    return corridor_digit.cast("bigint") * 2 + F.pmod(
        direction_digit.cast("int"), F.lit(2)
    )


def route_of_train(padded_number: str = "train_number") -> Column:
    """Return the route ID from a train number's second and fifth characters, or null unless both are digits."""
    route = route_id(F.substring(padded_number, 2, 1), F.substring(padded_number, 5, 1))
    return F.when(F.col(padded_number).rlike(r"(?s)\A.[0-9]..[0-9]"), route)


def explode_travel_classes() -> Column:
    """Explode each row into one row per travel class."""
    return F.explode(F.lit(list(SEATS_PER_UNIT)))


def available_seats(
    composition: str = "composition", travel_class: str = "class"
) -> Column:
    """Return a train's seat capacity in a travel class, or null for an unknown class."""
    seats_by_class = F.create_map(
        *(F.lit(item) for pair in SEATS_PER_UNIT.items() for item in pair)
    )
    return F.col(composition).cast("bigint") * F.try_element_at(
        seats_by_class, F.col(travel_class)
    )


def train_hour(departure_time: str = "departure_time") -> Column:
    """Convert an ``HH:mm:ss`` time to ``HH:mm``, returning null for any other input."""
    is_valid = F.col(departure_time).rlike(
        r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    )
    return F.when(is_valid, F.substring(departure_time, 1, 5))


def train_departure(boarding_time: str, hour: str = "train_hour") -> Column:
    """Return the departure time from the origin station: the latest ``hour`` at or before boarding."""
    same_day_ts = F.to_date(boarding_time).cast("timestamp_ntz") + F.col(hour).cast(
        "interval hour to minute"
    )
    return F.when(
        same_day_ts > F.col(boarding_time), same_day_ts - F.expr("INTERVAL 1 DAY")
    ).otherwise(same_day_ts)


def service_date(train_date: str, hour: str = "train_hour") -> Column:
    """Return a train's operating day, falling back to ``train_date`` if the hour is null."""
    return F.date_sub(
        train_date, F.when(F.col(hour) <= SERVICE_DAY_END, 1).otherwise(0)
    )


def train_key(date_column: str) -> Column:
    """Build a human-readable key from the date, train number and origin-destination pair."""
    return F.concat_ws(" - ", F.col(date_column).cast("string"), "train_number", "od")
