"""The 40-field tender record and the declared schema of every input table."""

# Record columns in order, mapped to their spreadsheet display headers.
HEADERS = {
    "source_website": "Source Website",
    "fetch_date": "Fetch Date",
    "organisation": "Organisation",
    "tender_count": "Tender Count",
    "organization_chain": "Organization Chain",
    "tender_reference_number": "Tender Reference Number",
    "tender_id": "Tender ID",
    "tender_type": "Tender Type",
    "tender_category": "Tender Category",
    "form_of_contract": "Form of Contract",
    "tender_fee_rs": "Tender Fee in Rs",
    "tender_fee_exemption_allowed": "Tender Fee Exemption Allowed",
    "emd_amount_rs": "EMD Amount in Rs",
    "emd_exemption_allowed": "EMD Exemption Allowed",
    "emd_fee_type": "EMD Fee Type",
    "title": "Title",
    "work_description": "Work Description",
    "nda_pre_qualification": "NDA/Pre Qualification",
    "tender_value_rs": "Tender Value in Rs",
    "contract_type": "Contract Type",
    "location": "Location",
    "product_category": "Product Category",
    "sub_category": "Sub Category",
    "bid_validity_days": "Bid Validity(Days)",
    "period_of_work_days": "Period of Work(Days)",
    "pre_bid_meeting_place": "Pre Bid Meeting Place",
    "pre_bid_meeting_address": "Pre Bid Meeting Address",
    "pre_bid_meeting_date": "Pre Bid Meeting Date",
    "bid_opening_place": "Bid Opening Place",
    "published_date": "Published Date",
    "bid_opening_date": "Bid Opening Date",
    "document_sale_start_date": "Document Download / Sale Start Date",
    "document_sale_end_date": "Document Download / Sale End Date",
    "clarification_start_date": "Clarification Start Date",
    "clarification_end_date": "Clarification End Date",
    "bid_submission_start_date": "Bid Submission Start Date",
    "bid_submission_end_date": "Bid Submission End Date",
    "authority_name": "Tender Inviting Authority Name",
    "authority_address": "Tender Inviting Authority Address",
    "tender_detail_url": "Tender Detail URL",
}

FIELDS = tuple(HEADERS)
# The first four fields are crawl metadata; the rest come from the detail page.
DETAIL_FIELDS = FIELDS[4:]
# Exclude the detail URL, which changes with every crawl and is not part of the tender's content.
CONTENT_FIELDS = DETAIL_FIELDS[:-1]

AMOUNT_FIELDS = ("tender_fee_rs", "emd_amount_rs", "tender_value_rs")
COUNT_FIELDS = ("tender_count", "bid_validity_days", "period_of_work_days")
PORTAL_DATE_FIELDS = tuple(name for name in DETAIL_FIELDS if name.endswith("_date"))

PAGE_KINDS = ("directory", "listing", "detail")

RECORD_KEY = ("source_website", "tender_id")
TENDER_KEY = ("source", "tender_id")
RUN_KEY = ("source", "run_id")
ORG_KEY = (*RUN_KEY, "org_pos")
PAGE_KEY = (*RUN_KEY, "page_kind", "url", "page_no")
LISTING_ORDER = ("page_no", "row_pos")
ROW_KEY = (*ORG_KEY, *LISTING_ORDER)

RECORD_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

TABLE_SCHEMAS = {
    "captures": """capture_id bigint, source string, run_id bigint, run_ts timestamp_ntz, page_kind string,
        url string, page_no int, fetched_at timestamp_ntz, html string""",
    "feed_pages": """response_id bigint, source string, run_id bigint, run_ts timestamp_ntz,
        fetched_at timestamp_ntz, payload string""",
    "tenders": f"row_id bigint, {RECORD_SCHEMA}",
    "progress": "batch_id bigint, source string, next_org_index string, last_org_name string, last_run string",
    "sheet_rows": "sheet_id bigint, row_no int, source string, cells array<string>",
    "page_labels": "capture_id bigint, is_blocked boolean",
    "sources": "source string, base_url string, template string, enabled boolean",
    "page_layouts": """template string, row_marker string, directory_cells int, name_cell int, count_cell int,
        listing_cells int, title_cell int, link_marker string, next_word string, table_class string,
        caption_class string, value_class string""",
    "caption_rules": """priority bigint, template string, match_key string, field_name string, two_way boolean,
        is_amount boolean""",
    "section_rules": """priority bigint, template string, section_no int, section_label string, match_key string,
        field_name string, is_amount boolean""",
    "record_fields": "field_no bigint, field_name string, header_text string",
}
