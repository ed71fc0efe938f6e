"""A hand-made costing fixture covering every cleaning and costing rule.

All rows are invented for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from optionledger import schemas

D = Decimal
FOUR_SPACES = "    "

# vin, quantity, code, description, model text, price
SALES = [
    ("V01", 1, "A1", "Roof", "L100 Alpha", D(1000)),
    ("V01", 1, "A1", "Roof", "L100 Alpha", D(1000)),
    ("V02", 1, "A1", "Roof", "L100 Alpha", D(1000)),
    ("V02", -1, "A1", "Roof", "L100 Alpha", D(-1000)),
    ("V03", -1, "A1", "Roof", "L100 Alpha", D(-250)),
    ("V04", 1, "A1", "Roof", "L900 Omega", D(900)),
    ("V05", 1, "A1", "Roof", "L300 Gamma", D(800)),
    ("V06", 1, "A1", "Roof", "L400 Delta", D(700)),
    ("V07", 1, "ZZ", None, "L100 Alpha", D(200)),
    ("V08", 1, "B2", "Mats", "L200 Beta", D(100)),
    ("V09", 1, "A1", "Roof", "L100 Alpha", None),
    (None, 1, "A1", "Roof", "L200 Beta", D(700)),
    (None, 2, "A1", "Roof", "L200 Beta", D(1400)),
    ("V10", 1, "A1", "Roof", None, D(600)),
    ("V11", 1, "A1", "Roof", "Freelander /LR2", D(600)),
    ("V12", 1, None, "Misc", "L100", D(100)),
    ("V13", 1, "C3", "Tow", "L100 Alpha", D(300)),
    ("V14", 1, "D4", "Delete", FOUR_SPACES, D(50)),
    ("V15", 1, "A1", "Roof", "L100 Alpha", None),
    ("V15", 1, "A1", "Roof", "L100 Alpha", D(500)),
    ("V16", None, "ZZ", "Misc", "", D(10)),
]

# model, code, description, cost text, extra field
OPTIONS = [
    ("L100", "A1", "Roof", "400", None),
    ("L200", "A1", "Roof", "600", None),
    ("L300", "A1", "Roof", "0", None),
    ("L400", "A1", None, None, None),
    ("L100", "B2", "Mats", "0", None),
    ("L100", "C3", "Tow", "100", None),
    ("L100", "C3", "Tow kit", "120", None),
    ("L100", "D4", "Delete", "-30", None),
    ("L200", "D4", "Delete", "10", None),
    ("L100", None, "Misc", "77", None),
]

LINES = [
    ("L100", "North", "P1", "Alpha"),
    ("L200", "South", None, None),
    ("L300", None, "P3", "Gamma"),
]

# vin, model, model_name, brand, platform, code, net qty, net price, cost, profit, rule
EXPECTED = [
    ("V01", "L100", "Alpha", "North", "P1", "A1", 1, D(1000), D(400), D(600), 2),
    ("V02", "L100", "Alpha", "North", "P1", "A1", 0, D(0), D(0), D(0), 1),
    ("V03", "L100", "Alpha", "North", "P1", "A1", -1, D(-250), D(0), D(-250), 1),
    ("V04", "L900", "Omega", "Unknown", "Unknown", "A1", 1, D(900), D(500), D(400), 3),
    ("V05", "L300", "Gamma", "Unknown", "P3", "A1", 1, D(800), D(0), D(800), 2),
    ("V06", "L400", "Delta", "Unknown", "Unknown", "A1", 1, D(700), D(500), D(200), 3),
    ("V07", "L100", "Alpha", "North", "P1", "ZZ", 1, D(200), D(90), D(110), 4),
    ("V08", "L200", "Beta", "South", "Unknown", "B2", 1, D(100), D(45), D(55), 4),
    ("Unknown", "L200", "Beta", "South", "Unknown", "A1", 3, D(2100), D(600), D(1500), 2),
    ("V10", "Unkn", "wn", "Unknown", "Unknown", "A1", 1, D(600), D(500), D(100), 3),
    ("V11", "Unknown", "Unknown", "Unknown", "Unknown", "A1", 1, D(600), D(500), D(100), 3),
    ("V12", "L100", "Unknown", "North", "P1", None, 1, D(100), D(45), D(55), 4),
    ("V13", "L100", "Alpha", "North", "P1", "C3", 1, D(300), D(100), D(200), 2),
    ("V13", "L100", "Alpha", "North", "P1", "C3", 1, D(300), D(120), D(180), 2),
    ("V14", "Unknown", "Unknown", "Unknown", "Unknown", "D4", 1, D(50), D(-10), D(60), 3),
    ("V15", "L100", "Alpha", "North", "P1", "A1", 2, D(500), D(400), D(100), 2),
    ("V16", "", "Unknown", "Unknown", "Unknown", "ZZ", None, D(10), D("4.5"), D("5.5"), 4),
]


def frames(spark):
    sales = spark.createDataFrame(SALES, schemas.RAW_SALES)
    options = spark.createDataFrame(OPTIONS, schemas.OPTION_COSTS)
    lines = spark.createDataFrame(LINES, schemas.VEHICLE_LINES)
    return sales, options, lines
