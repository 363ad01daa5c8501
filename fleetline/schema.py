"""Column names of the delivered feeds.

Every feed column arrives as a nullable string exactly as delivered; nothing is
inferred.  The names below are the feed header names.
"""

VEHICLE = "vehicle__identification__id"
EPOCH = "metadata__time__epoch"
COUNTRY = "location__country__code"
CITY = "location__city__name"
LAT = "location__latitude__value"
LON = "location__longitude__value"
HEADING = "mobility__heading__angle"
SPEED = "mobility__speed__value"
PROVIDER = "metadata__provider__name"
STATE = "location__state__name"
VOLTAGE = "vehicle__hv_battery__voltage"
CHARGING = "vehicle__hv_battery__charging_duration"
ENERGY = "vehicle__hv_battery__energy"
FUEL = "manufacturer__fuel__type"
TEMPERATURE = "vehicle__hv_battery__temperature"
CAPACITY = "manufacturer__hv_battery__capacity"
ALTITUDE = "location__altitude__value"
SOURCE_FILE = "source_file"

NODE_ID = "node_id"

# The sixteen feed columns, in the order the coverage report lists them.
FEED_COLUMNS = (
    VEHICLE, EPOCH, COUNTRY, CITY, LAT, LON, HEADING, SPEED, PROVIDER, STATE,
    VOLTAGE, CHARGING, ENERGY, FUEL, TEMPERATURE, CAPACITY,
)

# Feed columns that carry numbers, profiled by the numeric column report.
NUMERIC_COLUMNS = (
    LAT, LON, HEADING, SPEED, VOLTAGE, CHARGING, ENERGY, TEMPERATURE, CAPACITY,
    ALTITUDE,
)

# Trip feed.
TRIP_ID = "trip_id"
START_EPOCH = "start_epoch"
END_EPOCH = "end_epoch"
WAYS_ID = "ways_id"
LINESTRING = "linestring"
TRAFFIC_COUNT = "traffic_count"
INTERSECTION_COUNT = "intersection_count"

TRIP_COLUMNS = (
    TRIP_ID, VEHICLE, START_EPOCH, END_EPOCH, WAYS_ID, LINESTRING, TRAFFIC_COUNT,
    INTERSECTION_COUNT,
)
# Bulky trip columns the slimming job removes.
BULKY_TRIP_COLUMNS = (LINESTRING, TRAFFIC_COUNT, INTERSECTION_COUNT)

# Boundary catalog and target lists.
BOUNDARY_NAME = "name"
BOUNDARY_WKT = "wkt"
LIST_NAME = "list_name"
LIST_ORD = "ord"
LIST_SPEC = "spec"
