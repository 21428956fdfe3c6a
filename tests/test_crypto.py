import base64

import pytest

from tillflow.operators.protect import decrypt_columns, encrypt_columns

# Made-up keys and values for the tests only.
KEY = bytes(range(32))
OTHER_KEY = bytes(range(1, 33))
IV = bytes(range(16, 32))
VALUES = [(1, "9000000001"), (2, None), (3, "+91 98 ☎ ünïcødé " * 40), (4, "9000000001")]


def _df(spark):
    return spark.createDataFrame(VALUES, "id int, phone string")


def test_gcm_round_trip_and_layout(spark):
    sealed = encrypt_columns(_df(spark), ["phone"], KEY)
    rows = {r.id: r.phone for r in sealed.collect()}
    assert rows[2] is None
    assert rows[1] != rows[4]
    raw = base64.b64decode(rows[1])
    assert len(raw) == 12 + len(b"9000000001") + 16
    assert "\n" not in rows[3]
    opened = {r.id: r.phone for r in decrypt_columns(sealed, ["phone"], KEY).collect()}
    assert opened == dict(VALUES)


def test_gcm_wrong_key_fails(spark):
    sealed = encrypt_columns(_df(spark).where("id = 1"), ["phone"], KEY)
    with pytest.raises(Exception):
        decrypt_columns(sealed, ["phone"], OTHER_KEY).collect()


def test_cbc_given_iv_is_repeatable(spark):
    sealed = encrypt_columns(_df(spark), ["phone"], KEY, iv=IV)
    rows = {r.id: r.phone for r in sealed.collect()}
    assert rows[1] == rows[4]
    raw = base64.b64decode(rows[3])
    assert raw[:16] == IV and (len(raw) - 16) % 16 == 0
    opened = {r.id: r.phone for r in decrypt_columns(sealed, ["phone"], KEY, mode="CBC").collect()}
    assert opened == dict(VALUES)


def test_key_not_in_output(spark, scratch):
    encrypt_columns(_df(spark), ["phone"], KEY).write.parquet(scratch + "/enc")
    blob = b"".join(r.content for r in spark.read.format("binaryFile").load(scratch + "/enc").collect())
    assert KEY not in blob and b"9000000001" not in blob
