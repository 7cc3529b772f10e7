"""Builders of small raw and cleaned tables for tests (values are made up)."""

from __future__ import annotations

UUID_A = "123e4567-e89b-42d3-a456-426614174000"
UUID_B = "9b2f1c3e-5d4a-4e6f-8a7b-1c2d3e4f5a6b"

USERS = ("index long, first_name string, last_name string, company string, email_address string, "
         "address string, country string, country_code string, phone_number string, "
         "date_of_birth string, join_date string, user_uuid string")
CARDS = "card_number string, expiry_date string, card_provider string, date_payment_confirmed string"
STORES = ("index long, address string, longitude string, lat string, locality string, "
          "store_code string, staff_numbers string, opening_date string, store_type string, "
          "latitude string, country_code string, continent string")
PRODUCTS = ("unnamed_0 long, product_name string, product_price string, weight string, "
            "category string, ean string, date_added string, uuid string, removed string, "
            "product_code string")
ORDERS = ("level_0 long, index long, date_uuid string, first_name string, last_name string, "
          "user_uuid string, card_number string, store_code string, product_code string, "
          "column_1 string, product_quantity long")
DATES = "timestamp string, month string, year string, day string, time_period string, date_uuid string"

CLEAN_ORDERS = ("order_id long, date_uuid string, user_uuid string, card_number string, "
                "store_code string, product_code string, product_quantity short")
CLEAN_PRODUCTS = ("product_name string, product_price_pounds double, weight_kg double, "
                  "category string, ean string, date_added date, uuid string, "
                  "still_available boolean, product_code string, weight_class string")
CLEAN_STORES = ("address string, longitude double, locality string, store_code string, "
                "staff_numbers short, opening_date date, store_type string, latitude double, "
                "country_code string, continent string")


def user(index, country="United Kingdom", code="GB", phone="02079460123", uuid=UUID_A, **kw):
    row = dict(index=index, first_name="Ann", last_name="Lee", company="Co", email_address="a@b.c",
               address="1 Road", country=country, country_code=code, phone_number=phone,
               date_of_birth="1990-01-02", join_date="2010/03/04", user_uuid=uuid)
    row.update(kw)
    return tuple(row.values())


def store(index, code, locality="Town", lat_=None, latitude="51.5", country="GB", **kw):
    row = dict(index=index, address="1 High St", longitude="-0.1", lat=lat_, locality=locality,
               store_code=code, staff_numbers="12", opening_date="2001-02-03",
               store_type="Local", latitude=latitude, country_code=country, continent="Europe")
    row.update(kw)
    return tuple(row.values())


def product(label, code, price="£1.00", weight="1kg", uuid=UUID_A, **kw):
    row = dict(unnamed_0=label, product_name="Thing", product_price=price, weight=weight,
               category="toys", ean="12345678", date_added="2020-01-01", uuid=uuid,
               removed="Still_avaliable", product_code=code)
    row.update(kw)
    return tuple(row.values())


def order(level_0, index, store="ST-1", product="P-1", qty=1, date_uuid=UUID_B, uuid=UUID_A, **kw):
    row = dict(level_0=level_0, index=index, date_uuid=date_uuid, first_name=None, last_name=None,
               user_uuid=uuid, card_number="4000", store_code=store, product_code=product,
               column_1=None, product_quantity=qty)
    row.update(kw)
    return tuple(row.values())
