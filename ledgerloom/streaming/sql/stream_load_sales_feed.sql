-- The keys are those of a feed that arrives in one batch; in other batches only they may differ.
${load_sales_feed}
