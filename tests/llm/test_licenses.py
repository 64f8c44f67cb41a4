"""Licence texts as they stand in files; the lines around them are made up."""

from pyspark.sql import functions as F

from sluice.llm import licenses

MIT = """Copyright (c) 2020 Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
GPL = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version. */"""
SHARE = "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."


def test_wrapped_licence_texts_are_named(spark):
    texts = [MIT, BSD, GPL, SHARE, GPL.replace("General", "Lesser General"),
             "A plain line about the weather\nand one about permission to enter.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.LicenseModel(spark, docs).scan(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.line, r.family) for r in found] == [
        (0, 2, "mit"), (1, 0, "bsd"), (2, 0, "gpl"), (3, 0, "cc-by-sa"), (4, 0, "lgpl")]


def test_every_line_counts_in_training(spark):
    line = "He works under license in public software."

    def unknown(copies):
        docs = spark.createDataFrame([(1, "\n".join([line] * copies + ["A plain line."]))],
                                     "doc_id long, text string")
        model = licenses.LicenseModel(spark, docs)
        grams = docs.select(licenses.word_pairs(F.lit(line)).alias("grams"))
        return model.model.transform(model.counter.transform(grams)).first().probability[0]

    assert unknown(1) < unknown(300) - 0.01
