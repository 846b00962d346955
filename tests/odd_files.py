"""Edge-case source files and manifests. All are synthetic, and many are intentionally corrupt."""

from datetime import datetime

from tests.support import make_export_file_row

_SECTOR_HEADERS = ",".join(f"부문별(2020=100)({level})" for level in range(1, 6))
_TRADE_HEADERS = "ICT산업별(1),ICT산업별(2),ICT산업별(3)"

_CONTENTS_BY_DATASET = {
    "survey": [
        '기업경영판단별(1),2020.1,2020.01 p),2020.01,2020.10,2020.10,2020.13,2020.11,비고\r\n"""수출""",1,2,3,4,-,6,7,x\r\n'
        "\r\n\t내수판매 ,10,20,30,X,50\r\n수출,5,6,7,8,9,1,2,,surplus\r\n,1,1\r\n기타,9,9,9,9,9,9,9,9",
        "항목,2020.01,2020.01\n고용,3,4\n수출,-,5\n자금,5,6\n",
        "기업경영판단별(1),2020.01,2020.01\n고용,3,4\n",
        "2020.01,기업경영판단별(1),2020.01,2020.01\n7,수출,8,9\n",
    ],
    "capital": [
        '계정항목별,1993,2019,2019,2021 p),1899,2100,2022, 2023 \n" 정보통신업",1,2,3,4,5,6,"1,234",1.2E+03\n정보통신업 외,1,1\n',
        '\N{BYTE ORDER MARK}"계정항목별",계정항목별,2020\n정보통신업,기타,1e999\n기타,정보통신업,5\n"정보통신업',
    ],
    "population": [
        "가정별,성별,연령별,2020,2021,2020\n중위,전체,15 - 19세,1,-,2\n고위,전체,60 - 64세,10,X,20\n중위, 전체,20 - 24세,5,5,5\n",
        "연령별,성별,가정별,2020,비고\n",
        "가정별,성별,연령별,2020\n중위,남자,15 - 19세,4\n",
    ],
    "productivity": [
        "a,b,2020.1/4,2020.1/4,2020.1/4 p),2020.2/4,2020.2/4,2020.3/4,2020.5/4,2020.4/4\n"
        "산업별(1),산업별(2),원데이터,증감률,원데이터,원데이터,증감률,전분기 대비 증감,원데이터\n"
        "비농전산업,소계,,2,3,,,-,7,8\n비농전산업,소계,1,2,3, ,,6\n비농전산업 ,소계,1,1,1,1,1,1,1,1\n",
        "산업별(1),산업별(2),2020.1/4\n",
    ],
    "unemployment": [
        "성별,연령계층별,2020.01,2020.02\n계,계,1,2\n계,15세 이상,-,-\n",
        "성별,연령계층별,2020.01,2020.01\n계,계,1,2\n계,계,3,NaN\n여자,15세 이상,9,9\n",
    ],
    "wage_a": [
        '\n"제목, 2001"\n산업별 ,규모별,2001.03.01,비고,2001.03.02,2001.03.03 p),2001.13.01,2001.04.02,2001.04.03,2001.05.01\n'
        "광업,전규모,9,9,9,9,9,9,9,9\n전산업(A),전규모(10인),1,x,2,3,-,,-,5\n전산업,전규모,7,7,7,7,7,7,7,7\n",
        "산업별,규모별,2001.03.01\n",
    ],
    "wage_b": [
        "산업분류별,규모별,항목,단위,2019.3 월,2019.10 월,2019.14 월,2019.05,\n전체,전규모,전체임금총액 똠,천원,1,2,3,4,\n"
        "전체,전규모(1인),전체임금총액,원,5,-,7,8,\n전체,전규모,수당,천원,1,1,1,1,\n".encode(
            "cp949"
        ),
    ],
    "prices": [
        '시도별,2020.01,2020.01,2020.02,2020.03,2020.03,합계\n"전국 ",100,0,101,-0.5,1,2\n전국,100,inf\n'
    ],
    "exchange": [
        '국가(통화단위)별,2019,2020,2021,2024\n 대한민국(Won),1.,12.3f,+.5,7\n대한민국(won),1,1,1\n"""대한민국(Won)""",2'
    ],
    "loans": [
        "계정항목별,2020.01,2020.01,2020.02,2020.03\n기업대출 (연리%)\N{NO-BREAK SPACE},1,2,-,４\n기업대출 (연리%) 1),9,9,9,9\n",
        "계정항목별,2020.01,2020.02\n기업대출 (연리%),5,6\n",
        "계정항목별,2020.01\n기업대출 (연리%),-\n",
        "계정항목별,2020.01\n가계대출,3\n",
    ],
    "trade": [
        f"{_TRADE_HEADERS},2020,2020,2020 p),2021,2021,2022\n{_TRADE_HEADERS},수출액 (백만US$),수입액 (백만US$),수출액 (백만US$),"
        "수입액 (백만US$),수지,수출액 (백만US$)\n 합계,소계,소계,1,2,3,4,5,-\n합계,소계,소계,8\n부품,소계,합계,9,9,9,9,9,9\n",
    ],
    "gdp": [
        '계정항목별,1995.2/4, 1995.3/4 p),1995.02,\n정보통신업,1,"""",3,4\n정보통신업 ,5,6,7,8\n'
    ],
    "equipment": [
        f"{_SECTOR_HEADERS},2020.01,2020.01 p),2020.02,2020.03\n{_SECTOR_HEADERS},원지수 (2020=100),원지수 (2020=100), 계절조정지수\n"
        "a,b,c, 전기기기 및 장치,반도체 제조용 기계,1,2,3,4\na,b,c,공정장비,반도체 제조용 기계 ,5,-,7\n",
        f"{_SECTOR_HEADERS},2020.01\n{_SECTOR_HEADERS},원지수 (2020=100)\na,b,c,전기기기 및 장치,소계,11\n",
    ],
    "software": [
        "x,y,2019,2019,2020\n비목별(1),비목별(2),총 연구개발비 (백만원),비중 (%),연구개발비 (백만원)\n"
        '" 자산, ""성""\\",컴퓨터 소프트웨어,-,1,2\n,컴퓨터 소프트웨어,3,4,5\n자산, 컴퓨터 소프트웨어,6,7,8\n',
    ],
    "power": [
        '월별,시간별,2023,2023,23\n월별,시간별,"컴퓨터 프로그래밍, 운영",광업,컴퓨터 프로그래밍\n 1월,1시,1,2,3\n2월\n'
    ],
}

_FAILED_DOWNLOADS = [
    None,
    b"",
    b"\xef\xbb\xbf",
    "계정항목별,2020\n".encode("utf-16"),
    b"\xfe\xa1,2020",
    "<html>\n</html>\n",
]


def _make_export_rows() -> list[tuple]:
    files = [
        (dataset, content)
        for dataset, contents in _CONTENTS_BY_DATASET.items()
        for content in (*contents, *_FAILED_DOWNLOADS)
    ]
    files += [("LOANS", _CONTENTS_BY_DATASET["loans"][1]), ("weather", None)]
    fetch_times = [datetime(2026, 1, 15), datetime(2025, 6, 1), datetime(2026, 1, 15)]
    rows = [
        make_export_file_row(i, *file, fetched_at=fetch_times[i % 3])
        for i, file in enumerate(files)
    ]
    duplicates = [
        (1000 + file_id, *rest)
        for file_id, *rest in rows
        if rest[1] in ("equipment", "survey")
    ]
    return (
        rows
        + duplicates
        + [
            make_export_file_row(
                2000, "loans", _CONTENTS_BY_DATASET["loans"][1], area_id=2
            )
        ]
    )


EXPORTS = _make_export_rows()

SERIES_FILES = [
    (
        1,
        1,
        "a.csv",
        " 시점 ,값,값\n2020.03,3,9\n2020-01-15,1,9\n2020.01,2\n2020.2/4,-\n1970,5\n주석\n".encode(
            "cp949"
        ),
    ),
    (2, 1, "B.CSV", b",rate\r\n2025-11-01,1\r\n2025-12-01,2\r\n"),
    (3, 1, "c.xlsx", b"PK"),
    (4, 1, "d.csv", None),
    (5, 1, "e.csv", b"when,rate\n"),
    (6, 1, "f.csv", b"when,rate\nnever,1\n"),
    (7, 2, "a.csv", b""),
]
MANIFEST = [
    (1, 1, "first", "a.csv", "시점", "값"),
    (2, 1, "first", "B.CSV", "", "rate"),
    (3, 1, "first", "gone.csv", "", "rate"),
    (4, 1, "a.b `c`", "a.csv", "시점", "값"),
    (5, 1, "sheet", "c.xlsx", "x", "y"),
    (6, 1, "null", "d.csv", "x", "y"),
    (7, 1, "bare", "e.csv", "when", "rate"),
    (8, 1, "undated", "f.csv", "when", "rate"),
    (9, 1, "nameless", None, "when", "rate"),
    (10, 1, "no column", "B.CSV", None, "rate"),
    (11, 1, "padded", "a.csv", " 시점 ", "값"),
    (12, 2, "first", "a.csv", "시점", "값"),
    (13, 1, "First", "a.csv", "시점", "값"),
    (14, 1, "area_id", "a.csv", "시점", "값"),
]
