"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from martloom.analytics import baskets, customers, offers, retention, sales, sequences
from martloom.feeds import (
    arrival,
    csv_exports,
    exchange_rates,
    loads,
    quality,
    register,
)
from martloom.marts import currency, erasure, loyalty, plain, queue, revisions, upkeep
from martloom.models import age_bands, forecasts, recommendations, segments, words
from martloom.plans import rebuilds, requests
from martloom.streaming import counts, intake, marts, streaks
from martloom.text import archives, corpus, documents, estimates, reports

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        plain.build_plain_mart,
        plain.monthly_mart_history,
        currency.build_currency_mart,
        currency.launch_currency_mart,
        currency.all_currency_marts,
        loyalty.launch_loyalty_mart,
        loyalty.finish_loyalty_chain,
        loyalty.step_loyalty_mart,
        loyalty.build_loyalty_history,
        queue.queued_loyalty_marts,
        upkeep.refresh_marts,
        upkeep.late_rows_mart_refresh,
        upkeep.mart_reconciliation,
        revisions.stale_chain_rebuild,
        revisions.deliver_into_marts,
        erasure.erase_closed_accounts,
        requests.backfill_plan,
        requests.loyalty_chain_plan,
        rebuilds.stale_stored_marts,
        csv_exports.transaction_csv_ingest,
        csv_exports.merge_csv_delivery,
        loads.price_conversion,
        loads.load_enriched_months,
        loads.purchase_quantities,
        register.customer_age_bands,
        quality.transaction_rejects,
        quality.orphan_keys,
        quality.master_key_audit,
        quality.article_id_repair_audit,
        arrival.month_coverage,
        arrival.stale_mart_diff,
        exchange_rates.daily_exchange_rates,
        exchange_rates.rate_fallback_audit,
        exchange_rates.rate_repair,
        retention.loyalty_streaks,
        retention.cohort_retention,
        retention.monthly_buyer_flows,
        offers.loyalty_level_sweep,
        offers.offer_funnel,
        offers.offer_next_month_return,
        offers.export_offer_audience,
        offers.missed_offers,
        customers.customer_spend_trend,
        customers.customer_rfm_scores,
        customers.purchase_gaps,
        customers.customer_group_counts,
        customers.favourite_group_moves,
        sales.band_group_sales_summary,
        sales.top_spenders_by_band,
        sales.top_articles_by_group,
        sales.spend_concentration,
        sales.approx_distinct_buyers,
        sales.approx_spend_quantiles,
        baskets.articles_bought_together,
        baskets.frequent_group_sets,
        sequences.next_article_pairs,
        sequences.article_families,
        sequences.article_rank,
        archives.archive_word_count,
        archives.archive_bigram_count,
        archives.archive_keywords,
        archives.archive_text_extract,
        corpus.corpus_word_count,
        corpus.corpus_bigram_count,
        documents.document_word_count,
        documents.document_ngram_count,
        reports.top_words,
        reports.top_bigrams,
        reports.top_bigrams_by_folder,
        reports.folder_text_totals,
        reports.bigram_collocations,
        reports.vocabulary_coverage,
        estimates.approx_vocabulary_size,
        estimates.approx_frequent_bigrams,
        segments.customer_segments,
        forecasts.predict_repeat_purchases,
        forecasts.predict_spend,
        recommendations.recommend_articles,
        age_bands.age_band_model,
        words.next_word_model,
        words.similar_words,
        intake.stream_transaction_intake,
        marts.stream_currency_mart,
        marts.stream_weekly_group_sales,
        streaks.stream_loyalty_offers,
        counts.stream_archive_word_count,
        counts.stream_file_bigram_count,
    )
}
