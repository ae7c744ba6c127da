"""All names, email addresses and phone numbers in these tests are synthetic."""

import json
from datetime import date

from crmflow.plans.contacts.cohorts import contact_conversion_cohorts
from crmflow.plans.contacts.duplicates import (
    cluster_duplicate_contacts,
    merge_contacts_by_email,
    similar_company_names,
)
from crmflow.plans.contacts.links import deal_contact_links, won_amount_by_company
from crmflow.plans.contacts.marketing import marketable_contacts_by_domain
from tests.builders import deliveries, record, make_deal_row, collect_rows, staged


def make_linked_deal(deal_id, *links, dealstage="closedwon", **columns):
    entries = [link if isinstance(link, dict) else {"id": link} for link in links]
    associations = json.dumps({"contacts": {"results": entries}})
    return make_deal_row(
        deal_id, associations=associations, dealstage=dealstage, **columns
    )


def test_clusters_contacts_transitively_by_email_and_phone(spark, inputs):
    feed = deliveries(
        record("9", email=" A@x.example"),
        record("8", email="a@X.example", phone="555-0100"),
        record("10", phone="(555) 0100"),
        *[record(contact_id, email="@x", phone="123456") for contact_id in "12"],
        {**record("3", email="a@x.example"), "account_id": 2},
        record("0", archived=True, email="a@x.example"),
    )
    assert collect_rows(
        cluster_duplicate_contacts(spark, inputs(contact_updates=feed))
    ) == [
        *[("1", 1, "1", 1), ("10", 1, "10", 3), ("2", 1, "2", 1)],
        *[("3", 2, "3", 1), ("8", 1, "10", 3), ("9", 1, "10", 3)],
    ]


def test_merged_contact_keeps_latest_non_blank_values(spark, inputs):
    feed = deliveries(
        record("1", 2, email="a@x", firstname="Tied", lastname=" Kept "),
        record("2", 2, email="A@x ", firstname="Last", lastname=" "),
        record("3", None, email="a@x", firstname="Undated", phone="1", company=""),
        record("4", email="a@x@y"),
    )
    assert collect_rows(
        merge_contacts_by_email(spark, inputs(contact_updates=feed))
    ) == [(1, "a@x", 3, "2", "Last", " Kept ", "1", None, None)]


def test_company_names_match_at_60_percent_trigram_similarity(spark, inputs):
    names = ["abcde", " ABCDE", "abcdefg", "abcdxyz", "ab"]
    contacts = [record(str(i), company=name) for i, name in enumerate(names)]
    feed = deliveries(*contacts, {**record("9", company="abcdef"), "account_id": 2})
    actual = collect_rows(similar_company_names(spark, inputs(contact_updates=feed)))
    assert actual == [(1, "abcde", "abcdefg", 0.6)]


def test_links_include_contact_status(spark, inputs, output_dir, published):
    typed_links = [
        {"id": "a", "type": link_type} for link_type in ("z", "B", "z", None)
    ]
    input_dir = inputs(
        deals_staging=staged(
            make_linked_deal("1", "old"),
            make_linked_deal("1", *typed_links, "b", "c", None),
        ),
        contact_updates=deliveries(
            record("a", email=" A@x"), record("b", archived=True)
        ),
    )
    deal_contact_links(spark, input_dir, output_dir)
    assert collect_rows(published("deal_contact_links")) == [
        ("1", "a", ["B", "z"], "active", " A@x"),
        ("1", "b", [], "archived", None),
        ("1", "c", [], "unknown", None),
    ]


def test_won_deal_is_attributed_to_first_contact_with_company(spark, inputs):
    companies = {"blank": " ", "a": " Acme", "b": "Bolt"}
    contacts = [
        record(contact_id, company=name) for contact_id, name in companies.items()
    ]
    input_dir = inputs(
        contact_updates=deliveries(
            *contacts, record("gone", archived=True, company="Gone")
        ),
        deals_staging=staged(
            make_linked_deal("1", "unknown", "gone", "blank", "a", "b", amount=5),
            make_linked_deal("2", "a"),
            make_linked_deal("3", "b", dealstage="closedlost", amount=9),
            make_linked_deal("4", "blank"),
        ),
    )
    actual = collect_rows(won_amount_by_company(spark, input_dir))
    assert actual == [(None, None, 1, None), (1, "acme", 2, 5)]


def test_marketable_contacts_per_domain(spark, inputs):
    statuses = [
        ("a@X", " TRUE"),
        (" A@x", "false"),
        ("b@x", "yes"),
        ("a@", "true"),
        (None, None),
    ]
    feed = deliveries(
        *[
            record(str(i), email=email, hs_marketable_status=status)
            for i, (email, status) in enumerate(statuses)
        ]
    )
    assert collect_rows(
        marketable_contacts_by_domain(spark, inputs(contact_updates=feed))
    ) == [
        (1, None, 2, 0, 1, 0, 1),
        (1, "x", 3, 2, 1, 1, 1),
    ]


def test_cohort_conversion_time_uses_first_win_after_contact_creation(spark, inputs):
    contacts = [
        {**record(contact_id), "created_at": "2024-01-10"} for contact_id in "abcd"
    ]
    input_dir = inputs(
        contact_updates=deliveries(*contacts, record("e"), record("f", archived=True)),
        deals_staging=staged(
            make_linked_deal("earlier", "a", "b", closedate="2024-01-09"),
            make_linked_deal(
                "first", "a", "a", "e", "f", closedate="2024-01-11 12:00:00"
            ),
            make_linked_deal("second", "a", closedate="2024-05-01"),
            make_linked_deal("open", "c", dealstage=None),
        ),
    )
    assert collect_rows(contact_conversion_cohorts(spark, input_dir)) == [
        (1, None, 1, 1, 1, 1, None),
        (1, date(2024, 1, 1), 4, 3, 2, 0.5, 1.5),
    ]
