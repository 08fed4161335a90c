"""Raw log lines and messages (made up for the test) parse into typed rows or rejects."""

import datetime as dt

from campuslens.sources import lines


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_view_lines_drop_trailing_empty_fields(spark):
    good, bad = lines.parse_view_lines(
        frame(spark, [
            "u1,IndexActivity,open,2024-01-28 08:00:02,2024-01-28 08:00:32",
            "u,p,f,2024-01-28 08:00:00,",
            "u2,p,f,2024/01/28 08:00:00,2024-01-28 08:00:32",
            "u3,p,f,2024-01-28 08:00:00,2024-01-28 08:00:10,,,",
        ]),
        platform="android",
    )
    rows = {r.user_id: (r.enter_time, r.leave_time, r.platform) for r in good.collect()}
    assert rows == {
        "u1": (dt.datetime(2024, 1, 28, 8, 0, 2), dt.datetime(2024, 1, 28, 8, 0, 32), "android"),
        "u3": (dt.datetime(2024, 1, 28, 8, 0, 0), dt.datetime(2024, 1, 28, 8, 0, 10), "android"),
    }
    assert bad.count() == 2


def test_session_and_camera_lines(spark):
    good, bad = lines.parse_session_lines(frame(spark, ["u1,2024-01-28 08:00:01,2024-01-28 08:05:01,300,x,x", "u2,bad,time,1,x,x", "short"]))
    assert [(r.user_id, r.use_time) for r in good.collect()] == [("u1", 300)]
    assert bad.count() == 2
    good, bad = lines.parse_live_view_lines(frame(spark, ["u1,class1,cam1,2024-01-28 09:00:00,2024-01-28 09:10:00,600", "u1,,cam1,2024-01-28 09:00:00,,x"]))
    assert [(r.class_id, r.use_time) for r in good.collect()] == [("class1", 600)]
    assert bad.count() == 1


def test_login_messages_split_lines_and_check_place(spark):
    message = "\n".join([
        " u1 ,2024-01-28 08:00:01,iOS 10.2.1 iPhone 6s Plus 1.1.8,1080*1920,WIFI,P1,C1,A1,Main St,120.1,31.2",
        "u2,2024-01-28 08:00:02,Android 7 X 1.0.0,720*1280,,P1,C1,A1,Main St,120.1,31.2",
        "u3,2024-01-28 08:00:03,Android 7 X 1.0.0,720*1280,4G,P1,null,A1,Main St,120.1,31.2",
        "u4,too,few",
    ])
    good, bad = lines.parse_login_messages(frame(spark, [message]))
    assert [(r.user_id, r.device_network, r.city) for r in good.collect()] == [("u1", "WIFI", "C1")]
    assert bad.count() == 3
