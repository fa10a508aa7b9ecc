${raw_without_tokens}
