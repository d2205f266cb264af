"""Default settings for a new installation: the standard layout, its rules and the record headers."""

from bidloom.catalog import STANDARD_TEMPLATE_NAME, Template
from bidloom.schema import AMOUNT_FIELDS, DETAIL_FIELDS, HEADERS

# Captions that identify a tender. They have the highest priority and only match a caption that contains them.
_LEADING_CAPTIONS = {
    "organisation chain": "organization_chain",
    "tender reference number": "tender_reference_number",
    "tender id": "tender_id",
}

# The named sections of a standard detail page, each mapping row captions to field names.
_SECTIONS = {
    "Work Item Details": {
        "Title": "title",
        "Work Description": "work_description",
        "NDA/Pre Qualification": "nda_pre_qualification",
        "Tender Value": "tender_value_rs",
        "Product Category": "product_category",
        "Sub category": "sub_category",
        "Bid Validity": "bid_validity_days",
        "Period Of Work": "period_of_work_days",
        "Location": "location",
        "Pre Bid Meeting Place": "pre_bid_meeting_place",
        "Pre Bid Meeting Address": "pre_bid_meeting_address",
        "Pre Bid Meeting Date": "pre_bid_meeting_date",
        "Bid Opening Place": "bid_opening_place",
    },
    "Critical Dates": {
        "Published Date": "published_date",
        "Bid Opening Date": "bid_opening_date",
        "Document Download / Sale Start Date": "document_sale_start_date",
        "Document Download / Sale End Date": "document_sale_end_date",
        "Clarification Start Date": "clarification_start_date",
        "Clarification End Date": "clarification_end_date",
        "Bid Submission Start Date": "bid_submission_start_date",
        "Bid Submission End Date": "bid_submission_end_date",
    },
    "Tender Inviting Authority": {
        "Name": "authority_name",
        "Address": "authority_address",
    },
}


def build_settings_rows() -> dict[str, list[dict]]:
    """Build the default rows for ``record_fields``, ``page_layouts``, ``caption_rules`` and ``section_rules``."""
    # After the leading captions, each field is matched on its own header with the unit suffix removed.
    match_keys = {
        name: HEADERS[name].removesuffix(" in Rs").removesuffix("(Days)").lower()
        for name in DETAIL_FIELDS
    }
    caption_rules = [
        {"match_key": key, "field_name": name, "two_way": False}
        for key, name in _LEADING_CAPTIONS.items()
    ]
    caption_rules += [
        {"match_key": key, "field_name": name, "two_way": True}
        for name, key in match_keys.items()
    ]
    section_rules = [
        {
            "section_no": section_no,
            "section_label": label,
            "match_key": key,
            "field_name": name,
        }
        for section_no, (label, fields_by_caption) in enumerate(_SECTIONS.items(), 1)
        for key, name in fields_by_caption.items()
    ]
    return {
        "record_fields": [
            {"field_no": field_no, "field_name": name, "header_text": header}
            for field_no, (name, header) in enumerate(HEADERS.items(), 1)
        ],
        "page_layouts": [Template().markers()],
        "caption_rules": _assign_priorities(caption_rules),
        "section_rules": _assign_priorities(section_rules),
    }


def _assign_priorities(rules: list[dict]) -> list[dict]:
    return [
        {
            "priority": priority,
            "template": STANDARD_TEMPLATE_NAME,
            "is_amount": rule["field_name"] in AMOUNT_FIELDS,
            **rule,
        }
        for priority, rule in enumerate(rules, 1)
    ]
