"""Static reference data for regions and countries, independent of the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.tables import create_literal_df

# US states and the District of Columbia, by postal abbreviation.
US_STATES = """
    AL Alabama, AK Alaska, AZ Arizona, AR Arkansas, CA California, CO Colorado, CT Connecticut, DE Delaware,
    DC District of Columbia, FL Florida, GA Georgia, HI Hawaii, ID Idaho, IL Illinois, IN Indiana, IA Iowa,
    KS Kansas, KY Kentucky, LA Louisiana, ME Maine, MD Maryland, MA Massachusetts, MI Michigan, MN Minnesota,
    MS Mississippi, MO Missouri, MT Montana, NE Nebraska, NV Nevada, NH New Hampshire, NJ New Jersey,
    NM New Mexico, NY New York, NC North Carolina, ND North Dakota, OH Ohio, OK Oklahoma, OR Oregon,
    PA Pennsylvania, RI Rhode Island, SC South Carolina, SD South Dakota, TN Tennessee, TX Texas, UT Utah,
    VT Vermont, VA Virginia, WA Washington, WV West Virginia, WI Wisconsin, WY Wyoming
"""
# Canadian provinces and territories, and Australian states and territories, by postal abbreviation.
CANADIAN_PROVINCES = """
    AB Alberta, BC British Columbia, MB Manitoba, NB New Brunswick, NL Newfoundland and Labrador,
    NT Northwest Territories, NS Nova Scotia, NU Nunavut, ON Ontario, PE Prince Edward Island, QC Quebec,
    SK Saskatchewan, YT Yukon
"""
AUSTRALIAN_STATES = """
    ACT Australian Capital Territory, NSW New South Wales, NT Northern Territory, QLD Queensland, SA South Australia,
    TAS Tasmania, VIC Victoria, WA Western Australia
"""
UK_COUNTRIES = ("England", "Northern Ireland", "Scotland", "Wales")
COUNTRY_ALIASES = {
    "UK": "United Kingdom",
    "US": "United States",
    "USA": "United States",
}

# Approximate bounding boxes (south, north, west, east) for the countries with region data.
COUNTRY_BOXES = {
    "Australia": (-44, -9, 112, 154),
    "Canada": (41, 84, -142, -52),
    "United Kingdom": (49, 61, -9, 2),
    "United States": (18, 72, -180, -66),
}


def build_default_gazetteer(spark: SparkSession) -> DataFrame:
    """Build an (alias, region, country) lookup table with one row per place a lower-case alias can refer to.

    Covers all ISO countries and the regions of the countries in ``COUNTRY_BOXES``. A region code that is also a
    country code gets an extra row with null region and country to mark it as ambiguous.
    """
    locale = spark._jvm.java.util.Locale
    english = locale.ENGLISH
    countries = {
        code: locale("", code).getDisplayCountry(english)
        for code in locale.getISOCountries()
    }
    places = {(name, None, name) for name in countries.values()}
    places |= {(alias, None, name) for alias, name in COUNTRY_ALIASES.items()}
    places |= {(name, name, "United Kingdom") for name in UK_COUNTRIES}
    regions_by_country = {
        "United States": US_STATES,
        "Canada": CANADIAN_PROVINCES,
        "Australia": AUSTRALIAN_STATES,
    }
    for country, regions in regions_by_country.items():
        for region in regions.split(","):
            code, name = region.strip().split(" ", 1)
            places |= {
                (code, name, country),
                (name, name, country),
                *[(code, None, None)] * (code in countries),
            }
    rows = [(alias.lower(), *place) for alias, *place in places]
    return create_literal_df(spark, rows, "alias string, region string, country string")
