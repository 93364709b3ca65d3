"""Hand-sized landed rows with known answers.

The names, e-mail addresses and amounts are made up for the tests. The run's
clock is 2025-03-15 12:00:00, so the oldest accepted purchase time is
2015-03-18 12:00:00.
"""

import datetime as dt

from achatlake.schemas import BRONZE_ACHATS, BRONZE_CLIENTS

AS_OF = "2025-03-15 12:00:00"
LANDED = dt.datetime(2025, 3, 15, 1, 0, 0)

CLIENT_LINES = [
    (1, "Alice Martin", "alice@example.com", "2023-01-10", "France"),
    (2, "Bob Meyer", "bob@example.com", "2023-06-01", "Germany"),
    (2, "Bob Again", "bob2@example.com", "2023-06-02", "Spain"),
    (3, "Cam Roy", "cam.example.com", "2023-02-01", "Spain"),
    (4, "Dee Cole", "dee@example.com", "2024-02-29", ""),
    (5, "", "eve@example.com", "2023-03-01", "UK"),
    (6, "Fay Lund", "fay@example.com", "2030-01-01", "UK"),
    (7, "Gil Ito", "gil@example.com", "not-a-date", "Italy"),
    (7, "Gil Ito", "gil@example.com", "2022-05-05", "Italy"),
    (8, 'Hal "H", Jr', "hal@example.com", "2022-01-01", "NA"),
]

ACHAT_LINES = [
    (1, 1, "2024-12-30", "100.00", "Phone"),
    (2, 1, "2025-01-05", "50.00", "Mouse"),
    (3, 2, "2025-01-06", "200.00", "Phone"),
    (3, 2, "2025-01-07", "999.00", "Laptop"),
    (4, 3, "2025-03-01", "80.00", "Mouse"),
    (5, 4, "2025-03-15", "0.00", ""),
    (6, 7, "2025-03-01", "420.00", "Tablet"),
    (7, 1, "2025-03-02", "-5.00", "Mouse"),
    (8, None, "2025-03-02", "10.00", "Mouse"),
    (9, 2, "2025-03-16", "30.00", "Mouse"),
    (10, 2, "2015-03-18", "40.00", "Mouse"),
    (11, 2, "2015-03-19", "150.00", "Monitor"),
    (12, 1, "not-a-date", "60.00", "Mouse"),
]


def bronze_clients(spark, lines=CLIENT_LINES, source_file="clients_20250315_00.csv"):
    rows = [(*r, source_file, i + 1, LANDED) for i, r in enumerate(lines)]
    return spark.createDataFrame(rows, BRONZE_CLIENTS)


def bronze_achats(spark, lines=ACHAT_LINES, source_file="achats_20250315_00.csv"):
    rows = [(*r, source_file, i + 1, LANDED) for i, r in enumerate(lines)]
    return spark.createDataFrame(rows, BRONZE_ACHATS)
